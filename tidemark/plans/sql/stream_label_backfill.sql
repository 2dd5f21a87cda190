-- Rows in arrival order; a row is accepted when its day is later than every earlier
-- arrival of its series (a rejected row never raises that maximum).
WITH s AS (
  SELECT *, max(date_id) OVER (PARTITION BY series_id ORDER BY arrival_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM serving_feed
),
accepted AS (SELECT * FROM s WHERE seen IS NULL OR date_id > seen)
SELECT series_id, date_id - 1 AS date_id,
       CASE WHEN regexp_matches(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS forward_returns,
       CASE WHEN regexp_matches(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS risk_free_rate
FROM accepted
