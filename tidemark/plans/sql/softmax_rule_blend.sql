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
),
-- Past scores of the six rules, in rule order, and their softmax weights at temperature 1.
scores AS (
  SELECT * FROM (VALUES (1, 10.15), (2, 8.09), (3, 1.65), (4, 10.16), (5, 10.22), (6, 10.24)) AS s(k, score)
),
w AS (
  SELECT max(CASE WHEN k = 1 THEN e END) / sum(e) AS w1, max(CASE WHEN k = 2 THEN e END) / sum(e) AS w2,
         max(CASE WHEN k = 3 THEN e END) / sum(e) AS w3, max(CASE WHEN k = 4 THEN e END) / sum(e) AS w4,
         max(CASE WHEN k = 5 THEN e END) / sum(e) AS w5, max(CASE WHEN k = 6 THEN e END) / sum(e) AS w6
  FROM (SELECT k, exp(score) AS e FROM scores)
)
SELECT series_id, date_id,
       CASE WHEN f IS NULL THEN 1.0
            ELSE least(greatest(w1 * rule1 + w2 * rule2 + w3 * rule3 + w4 * rule4 + w5 * rule5 + w6 * rule6, 0), 2)
       END AS position
FROM r CROSS JOIN w
