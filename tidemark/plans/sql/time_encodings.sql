WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
)
SELECT series_id, date_id, ln(1 + date_id) AS log_t,
       sin(2 * pi() * date_id / 5) AS sin_5, cos(2 * pi() * date_id / 5) AS cos_5,
       sin(2 * pi() * date_id / 21) AS sin_21, cos(2 * pi() * date_id / 21) AS cos_21,
       sin(2 * pi() * date_id / 63) AS sin_63, cos(2 * pi() * date_id / 63) AS cos_63,
       sin(2 * pi() * date_id / 252) AS sin_252, cos(2 * pi() * date_id / 252) AS cos_252
FROM h
