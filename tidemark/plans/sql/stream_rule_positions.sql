-- One alpha forecast per (series_id, date_id); repeated rows are copies.
WITH a AS (
  SELECT series_id, date_id, min(median) AS f
  FROM forecast_bank WHERE family = 'alpha'
  GROUP BY series_id, date_id
)
SELECT series_id, date_id,
       CASE WHEN f IS NULL THEN 1.0
            ELSE least(greatest(
              0.16 * ((CASE WHEN f > 0 THEN 2.0 ELSE 0.0 END) + least(greatest(400 * f + 1, 0), 2)
                      + (CASE WHEN f > 0 THEN 0.80007 ELSE 0.0 END) + (CASE WHEN f > 9.437e-5 THEN 0.60013 ELSE 0.0 END)
                      + (CASE WHEN f > 0 THEN 0.09 ELSE 0.0 END))
              + 0.2 * f, 0), 2)
       END AS position
FROM a
