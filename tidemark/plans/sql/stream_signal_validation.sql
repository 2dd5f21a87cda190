-- Per run, every submitted row counted: null or NaN signals, and signals outside [0, 2].
WITH tallies AS (
  SELECT run_id, count(*) AS n_rows,
         count_if(signal IS NULL OR isnan(signal)) AS n_null,
         count_if(signal IS NOT NULL AND NOT isnan(signal) AND (signal < 0 OR signal > 2)) AS n_out
  FROM signal_runs
  GROUP BY run_id
)
SELECT run_id, n_rows, n_null, n_out, n_null = 0 AND n_out = 0 AS passes
FROM tallies
