WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
src AS (
  SELECT series_id, date_id, strategy, signal FROM signal_runs
  WHERE strategy IN ('hybrid_final', 'stack_rules', 'const_unit') AND signal IS NOT NULL AND NOT isnan(signal)
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id, strategy ORDER BY submitted_at DESC, signal_id DESC) = 1
)
SELECT h.series_id, h.date_id,
       coalesce(a.signal, b.signal, c.signal, 1.0) AS position,
       CASE WHEN a.signal IS NOT NULL THEN 'hybrid_final' WHEN b.signal IS NOT NULL THEN 'stack_rules'
            WHEN c.signal IS NOT NULL THEN 'const_unit' ELSE 'default' END AS source
FROM h
LEFT JOIN src a ON a.series_id = h.series_id AND a.date_id = h.date_id AND a.strategy = 'hybrid_final'
LEFT JOIN src b ON b.series_id = h.series_id AND b.date_id = h.date_id AND b.strategy = 'stack_rules'
LEFT JOIN src c ON c.series_id = h.series_id AND c.date_id = h.date_id AND c.strategy = 'const_unit'
