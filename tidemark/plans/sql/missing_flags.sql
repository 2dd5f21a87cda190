WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
)
SELECT series_id, date_id, E7, CAST(E7 IS NULL AS INTEGER) AS E7_isna, coalesce(E7, -1) AS E7_filled,
       S3, CAST(S3 IS NULL AS INTEGER) AS S3_isna, coalesce(S3, -1) AS S3_filled
FROM h
