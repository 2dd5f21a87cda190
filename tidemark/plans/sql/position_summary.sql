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
)
SELECT s.run_id,
       count(*) FILTER (WHERE h.forward_returns > 0) AS up_days,
       count(*) FILTER (WHERE h.forward_returns < 0) AS down_days,
       avg(s.signal) AS mean_position,
       avg(s.signal) FILTER (WHERE h.forward_returns > 0) AS mean_up,
       count(*) FILTER (WHERE s.signal > 0.01) AS n_active
FROM sig s JOIN h ON h.series_id = s.series_id AND h.date_id = s.date_id
WHERE s.signal IS NOT NULL AND NOT isnan(s.signal)
GROUP BY s.run_id
