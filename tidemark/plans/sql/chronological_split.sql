WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
i AS (
  SELECT series_id, date_id, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS i,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM h
)
SELECT series_id, date_id, CAST(i AS BIGINT) AS row_index,
       CASE WHEN i < floor(n * 0.99) THEN 'train' ELSE 'holdout' END AS part
FROM i
