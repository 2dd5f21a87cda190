WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
)
SELECT h.series_id, h.date_id, c.trade_date,
       CAST(CASE WHEN c.trade_date IS NOT NULL THEN (dayofweek(c.trade_date) + 6) % 7 END AS INTEGER) AS weekday,
       1990 + h.date_id / 252.0 AS approx_year
FROM h LEFT JOIN trade_calendar c ON c.date_id = h.date_id
