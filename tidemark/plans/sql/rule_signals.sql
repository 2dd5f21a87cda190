WITH bank AS (
  SELECT * FROM forecast_bank
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id, family ORDER BY median ASC NULLS LAST, log_variance ASC NULLS LAST) = 1
),
f AS (
  SELECT k.series_id, k.date_id, a.median AS f
  FROM (SELECT DISTINCT series_id, date_id FROM bank) k
  LEFT JOIN bank a ON a.series_id = k.series_id AND a.date_id = k.date_id AND a.family = 'alpha'
),
r AS (
  SELECT series_id, date_id, f,
         CASE WHEN f > 0 THEN 2.0 WHEN f IS NOT NULL THEN 0.0 END AS rule1,
         CASE WHEN f IS NOT NULL THEN least(greatest(400 * f + 1, 0), 2) END AS rule2,
         f AS rule3,
         CASE WHEN f > 0 THEN 0.80007 WHEN f IS NOT NULL THEN 0.0 END AS rule4,
         CASE WHEN f > 9.437e-5 THEN 0.60013 WHEN f IS NOT NULL THEN 0.0 END AS rule5,
         CASE WHEN f > 0 THEN 0.09 WHEN f IS NOT NULL THEN 0.0 END AS rule6
  FROM f
)
SELECT series_id, date_id, rule1, rule2, rule3, rule4, rule5, rule6 FROM r
