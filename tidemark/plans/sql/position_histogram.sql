WITH sig AS (
  SELECT * FROM signal_runs
  QUALIFY row_number() OVER (PARTITION BY run_id, date_id ORDER BY submitted_at DESC, signal_id DESC) = 1
),
v AS (
  SELECT strategy, CAST(least(floor(signal / 0.025), 79) AS INTEGER) AS bin
  FROM sig WHERE signal IS NOT NULL AND NOT isnan(signal) AND signal >= 0 AND signal <= 2
),
tot AS (SELECT strategy, count(*) AS total FROM v GROUP BY strategy),
cnt AS (SELECT strategy, bin, count(*) AS n FROM v GROUP BY strategy, bin)
SELECT t.strategy, CAST(b.bin AS INTEGER) AS bin, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (t.total * 0.025) AS density
FROM tot t CROSS JOIN range(0, 80) b(bin)
LEFT JOIN cnt c ON c.strategy = t.strategy AND c.bin = b.bin
