WITH h AS (
  SELECT series_id, date_id,
         CASE WHEN isfinite(forward_returns) THEN forward_returns END AS r,
         CASE WHEN isfinite(risk_free_rate) THEN risk_free_rate END AS rf
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
idx AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS i,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM h
),
-- Low-volatility position from the previous 80 returns (0.04 in warm-up or with a gap).
pos AS (
  SELECT *, least(greatest(1 + 45 * (0.006 - vol), 0), 2) AS p
  FROM (
    SELECT *, CASE WHEN i >= 80 AND count(r) OVER w80 = 80 THEN stddev_samp(r) OVER w80 ELSE 0.04 END AS vol
    FROM idx
    WINDOW w80 AS (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 80 PRECEDING AND 1 PRECEDING)
  )
),
-- Fold k - 1 tests rows b .. b + 119 with b = n - 120 k, for every b above the minimum training size.
folds AS (
  SELECT DISTINCT series_id, n, k, n - 120 * k AS b
  FROM idx, range(1, 100) t(k)
  WHERE n - 120 * k > 1500
),
tests AS (
  SELECT pos.*, CAST(folds.k - 1 AS INTEGER) AS fold, folds.b
  FROM pos JOIN folds ON pos.series_id = folds.series_id AND pos.i >= folds.b AND pos.i < folds.b + 120
),
parts AS (
  SELECT series_id, fold, count(*) AS cnt,
         stddev_samp(rf * (1 - p) + p * r) AS sd_s, stddev_samp(r) AS sd_r,
         exp(sum(ln(1 + (rf * (1 - p) + p * r - rf))) / count(*)) - 1 AS g_es,
         exp(sum(ln(1 + (r - rf))) / count(*)) - 1 AS g_er,
         min(date_id) AS test_start, max(date_id) AS test_end, any_value(b) AS train_rows
  FROM tests GROUP BY series_id, fold
),
scored AS (
  SELECT *,
         CASE WHEN cnt >= 2 AND sd_s <> 0 THEN sqrt(252) * g_es / sd_s END AS sharpe,
         CASE WHEN sd_r = 0 THEN 1.0 ELSE 1 + greatest(0, sd_s / sd_r - 1.2) END AS vol_penalty,
         1 + power(greatest(0, 25200 * (g_er - g_es)), 2) / 100 AS return_penalty
  FROM parts
),
per_fold AS (
  SELECT *, CASE WHEN sharpe IS NOT NULL THEN least(sharpe / (vol_penalty * return_penalty), 1e6) END AS score
  FROM scored
)
SELECT series_id, fold, test_start, test_end, CAST(train_rows AS BIGINT) AS train_rows,
       sharpe, vol_penalty, return_penalty, score
FROM per_fold
