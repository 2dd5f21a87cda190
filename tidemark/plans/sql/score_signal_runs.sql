WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
sig AS (
  SELECT * FROM signal_runs
  QUALIFY row_number() OVER (PARTITION BY run_id, date_id ORDER BY submitted_at DESC, signal_id DESC) = 1
),
j AS (
  SELECT s.run_id, s.signal AS p, h.forward_returns AS r, h.risk_free_rate AS rf
  FROM sig s JOIN h ON h.series_id = s.series_id AND h.date_id = s.date_id
),
ok AS (
  SELECT run_id, bool_and(p IS NOT NULL AND NOT isnan(p) AND p >= 0 AND p <= 2) AS valid FROM j GROUP BY run_id
),
good AS (SELECT j.* FROM j JOIN ok USING (run_id) WHERE ok.valid),
parts AS (
  SELECT run_id, count(*) AS n,
         stddev_samp(rf * (1 - p) + p * r) AS sd_s, stddev_samp(r) AS sd_r,
         exp(sum(ln(1 + (rf * (1 - p) + p * r - rf))) / count(*)) - 1 AS g_es,
         exp(sum(ln(1 + (r - rf))) / count(*)) - 1 AS g_er
  FROM good GROUP BY run_id
),
scored AS (
  SELECT *,
         CASE WHEN n >= 2 AND sd_s <> 0 THEN sqrt(252) * g_es / sd_s END AS sharpe,
         CASE WHEN sd_r = 0 THEN 1.0 ELSE 1 + greatest(0, sd_s / sd_r - 1.2) END AS vol_penalty,
         1 + power(greatest(0, 25200 * (g_er - g_es)), 2) / 100 AS return_penalty
  FROM parts
),
final AS (
  SELECT *, CASE WHEN sharpe IS NOT NULL THEN least(sharpe / (vol_penalty * return_penalty), 1e6) END AS score
  FROM scored
),
runs AS (SELECT run_id, any_value(strategy) AS strategy, any_value(series_id) AS series_id FROM sig GROUP BY run_id),
cnt AS (SELECT run_id, count(*) AS n_rows FROM j GROUP BY run_id)
SELECT r.run_id, r.strategy, r.series_id, coalesce(c.n_rows, 0) AS n_rows, coalesce(o.valid, true) AS valid,
       f.sharpe, f.vol_penalty, f.return_penalty, f.score
FROM runs r LEFT JOIN cnt c USING (run_id) LEFT JOIN ok o USING (run_id) LEFT JOIN final f USING (run_id)
