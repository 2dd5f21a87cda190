WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
c AS (
  SELECT series_id, date_id FROM h
  WHERE COLUMNS('^([DEIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') IS NOT NULL
)
SELECT series_id, date_id, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS row_index FROM c
