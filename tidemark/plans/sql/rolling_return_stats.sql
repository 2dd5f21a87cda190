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
  SELECT series_id, date_id, x,
         CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 5 THEN avg(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS mom_5,
         CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 10 THEN avg(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS mom_10,
         CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) >= 22 THEN avg(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS mom_22,
         CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 5 THEN stddev_samp(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS vol_5,
         CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 10 THEN stddev_samp(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS vol_10,
         CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) >= 22 THEN stddev_samp(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS vol_22,
         CASE WHEN count(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 65 PRECEDING AND CURRENT ROW) >= 66 THEN stddev_samp(x) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 65 PRECEDING AND CURRENT ROW) END AS vol_66
  FROM xs
)
SELECT series_id, date_id, mom_5, mom_10, mom_22, vol_5, vol_10, vol_22, vol_66,
       (x - mom_22) / (vol_22 + 1e-8) AS zscore_22
FROM st
