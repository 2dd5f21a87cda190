WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
d AS (
  SELECT series_id, date_id, risk_free_rate - lag(risk_free_rate) OVER (PARTITION BY series_id ORDER BY date_id) AS rf_diff
  FROM h
),
m AS (
  SELECT series_id, date_id, rf_diff,
         CASE WHEN count(rf_diff) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 5 THEN avg(rf_diff) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS rf_mom_5,
         CASE WHEN count(rf_diff) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) >= 22 THEN avg(rf_diff) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW) END AS rf_mom_22
  FROM d
)
SELECT series_id, date_id, rf_diff, rf_mom_5, rf_mom_22, rf_mom_22 > 0 AS rate_rising FROM m
