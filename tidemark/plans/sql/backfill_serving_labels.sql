WITH s AS (
  SELECT series_id, date_id,
         CASE WHEN regexp_matches(trim(lagged_forward_returns, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_forward_returns, E' \t\n\r') AS DOUBLE) END AS lagged_forward_returns,
         CASE WHEN regexp_matches(trim(lagged_risk_free_rate, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_risk_free_rate, E' \t\n\r') AS DOUBLE) END AS lagged_risk_free_rate
  FROM serving_feed
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY arrival_id) = 1
)
SELECT s.series_id, s.date_id, n.lagged_forward_returns AS forward_returns, n.lagged_risk_free_rate AS risk_free_rate
FROM s LEFT JOIN s n ON n.series_id = s.series_id AND n.date_id = s.date_id + 1
