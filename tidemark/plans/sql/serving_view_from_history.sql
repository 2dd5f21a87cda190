WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
l AS (
  SELECT * EXCLUDE (loaded_at, forward_returns, risk_free_rate, market_forward_excess_returns),
         lag(forward_returns) OVER w AS lagged_forward_returns,
         lag(risk_free_rate) OVER w AS lagged_risk_free_rate,
         lag(market_forward_excess_returns) OVER w AS lagged_market_forward_excess_returns,
         row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC) AS from_end
  FROM h WINDOW w AS (PARTITION BY series_id ORDER BY date_id)
)
SELECT * EXCLUDE (from_end) FROM l WHERE from_end <= 180
