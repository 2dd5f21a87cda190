WITH subs AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, date_id) AS n_subs FROM signal_runs
),
sig AS (
  SELECT * FROM subs
  QUALIFY row_number() OVER (PARTITION BY run_id, date_id ORDER BY submitted_at DESC, signal_id DESC) = 1
)
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (WHERE signal IS NULL OR isnan(signal)) AS n_null,
       count(*) FILTER (WHERE signal IS NOT NULL AND NOT isnan(signal) AND (signal < 0 OR signal > 2)) AS n_out,
       min(signal) FILTER (WHERE NOT isnan(signal)) AS min_signal,
       max(signal) FILTER (WHERE NOT isnan(signal)) AS max_signal,
       avg(signal) FILTER (WHERE NOT isnan(signal)) AS mean_signal,
       count(*) FILTER (WHERE n_subs > 1) AS n_resubmitted,
       count(*) FILTER (WHERE signal IS NULL OR isnan(signal)) = 0
         AND count(*) FILTER (WHERE signal IS NOT NULL AND NOT isnan(signal) AND (signal < 0 OR signal > 2)) = 0 AS passes
FROM sig GROUP BY run_id
