WITH bank AS (
  SELECT * FROM forecast_bank
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id, family ORDER BY median ASC NULLS LAST, log_variance ASC NULLS LAST) = 1
),
f AS (
  SELECT k.series_id, k.date_id, a.median AS f
  FROM (SELECT DISTINCT series_id, date_id FROM bank) k
  LEFT JOIN bank a ON a.series_id = k.series_id AND a.date_id = k.date_id AND a.family = 'alpha'
)
SELECT series_id, date_id,
       CASE WHEN f IS NOT NULL THEN least(greatest(400 * f + 1, 0), 2) END AS p_400_1,
       CASE WHEN f IS NOT NULL THEN least(greatest(150 * f + 1, 0), 2) END AS p_150_1,
       CASE WHEN f IS NOT NULL THEN least(greatest(400 * f, 0), 2) END AS p_400_0
FROM f
