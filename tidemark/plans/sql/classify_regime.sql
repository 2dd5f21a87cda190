WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
xs AS (
  SELECT series_id, date_id, forward_returns, risk_free_rate,
         lag(forward_returns) OVER (PARTITION BY series_id ORDER BY date_id) AS x
  FROM h
),
st AS (
  SELECT series_id, date_id, CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) >= 22 THEN avg(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS m, CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) >= 22 THEN stddev_samp(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS v
  FROM xs
),
rg AS (
  SELECT series_id, date_id,
         CASE WHEN m IS NULL OR v IS NULL THEN 'SIDEWAYS'
              WHEN m > 0.003 AND v < 0.008 THEN 'BULL'
              WHEN m < -0.003 OR v > 0.012 THEN 'BEAR'
              ELSE 'SIDEWAYS' END AS regime
  FROM st
)
SELECT series_id, date_id, regime,
       CASE regime
         WHEN 'BULL' THEN sum(CASE WHEN regime = 'BULL' THEN 1 ELSE 0 END) OVER w
         WHEN 'BEAR' THEN sum(CASE WHEN regime = 'BEAR' THEN 1 ELSE 0 END) OVER w
         ELSE sum(CASE WHEN regime = 'SIDEWAYS' THEN 1 ELSE 0 END) OVER w END / count(*) OVER w AS persistence
FROM rg
WINDOW w AS (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
