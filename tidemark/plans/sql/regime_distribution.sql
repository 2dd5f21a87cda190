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
),
tail AS (
  SELECT * FROM rg QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC) <= least(count(*) OVER (PARTITION BY series_id), 100) - 22
),
labels AS (SELECT * FROM (VALUES ('BULL'), ('BEAR'), ('SIDEWAYS')) t(regime)),
tot AS (SELECT series_id, (SELECT count(*) FROM tail WHERE tail.series_id = rg.series_id) AS n FROM rg GROUP BY series_id)
SELECT t.series_id, l.regime, CAST(count(r.date_id) AS BIGINT) AS n_rows, 100.0 * count(r.date_id) / nullif(t.n, 0) AS pct
FROM tot t CROSS JOIN labels l
LEFT JOIN tail r ON r.series_id = t.series_id AND r.regime = l.regime
GROUP BY t.series_id, l.regime, t.n
