WITH sig AS (
  SELECT * FROM signal_runs
  QUALIFY row_number() OVER (PARTITION BY run_id, date_id ORDER BY submitted_at DESC, signal_id DESC) = 1
)
SELECT run_id, date_id,
       CASE WHEN signal IS NULL OR isnan(signal) THEN 1.0 ELSE least(greatest(signal, 0), 2) END AS signal
FROM sig
