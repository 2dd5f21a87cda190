WITH h AS (
  SELECT series_id,
         CASE WHEN isfinite(forward_returns) THEN forward_returns END AS r,
         CASE WHEN isfinite(risk_free_rate) THEN risk_free_rate END AS f,
         CASE WHEN isfinite(market_forward_excess_returns) THEN market_forward_excess_returns END AS e
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
)
SELECT series_id, count(*) AS n_rows,
       count(*) FILTER (WHERE r - f - e IS NULL) AS n_missing,
       avg(r - e) FILTER (WHERE r - f - e IS NOT NULL) AS mean_implied_rate,
       avg(f) FILTER (WHERE r - f - e IS NOT NULL) AS mean_rate,
       avg(abs(r - f - e)) AS mean_abs_gap, max(abs(r - f - e)) AS max_abs_gap
FROM h
GROUP BY series_id
