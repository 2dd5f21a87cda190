WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
)
SELECT series_id, date_id,
       lag(forward_returns, 1) OVER w AS lag_fr_1,
       lag(forward_returns, 2) OVER w AS lag_fr_2,
       lag(forward_returns, 3) OVER w AS lag_fr_3,
       lag(forward_returns, 5) OVER w AS lag_fr_5,
       lag(forward_returns, 10) OVER w AS lag_fr_10,
       lag(forward_returns, 22) OVER w AS lag_fr_22,
       lag(risk_free_rate, 1) OVER w AS lag_rf_1,
       lag(risk_free_rate, 2) OVER w AS lag_rf_2,
       lag(risk_free_rate, 3) OVER w AS lag_rf_3,
       lag(risk_free_rate, 5) OVER w AS lag_rf_5,
       lag(risk_free_rate, 10) OVER w AS lag_rf_10,
       lag(risk_free_rate, 22) OVER w AS lag_rf_22
FROM h WINDOW w AS (PARTITION BY series_id ORDER BY date_id)
