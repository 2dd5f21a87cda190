WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
b AS (
  SELECT series_id, date_id,
         CASE WHEN forward_returns IS NULL THEN 1.0 WHEN forward_returns > 0 THEN 2.0 ELSE 0.0 END AS thr_2,
         CASE WHEN forward_returns IS NULL THEN 1.0 WHEN forward_returns > 0 THEN 0.80007 ELSE 0.0 END AS thr_080,
         CASE WHEN forward_returns IS NULL THEN 1.0 WHEN forward_returns > 0 THEN 0.60013 ELSE 0.0 END AS thr_060,
         CASE WHEN forward_returns IS NULL THEN 1.0 WHEN forward_returns > 0 THEN 0.09 ELSE 0.0 END AS thr_009,
         CASE WHEN market_forward_excess_returns IS NULL THEN 1.0
              ELSE least(greatest(400 * market_forward_excess_returns + 1, 0), 2) END AS lin
  FROM h
)
SELECT *, least(greatest(0.08 * thr_009 + 0.07 * thr_060 + 0.06 * thr_080 + 0.05 * thr_2 + 0.03 * lin, 0), 2) AS blend
FROM b
