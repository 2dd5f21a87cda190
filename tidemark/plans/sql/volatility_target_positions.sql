WITH bank AS (
  SELECT * FROM forecast_bank
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id, family ORDER BY median ASC NULLS LAST, log_variance ASC NULLS LAST) = 1
),
fa AS (SELECT series_id, date_id, median AS f FROM bank WHERE family = 'alpha'),
s AS (
  SELECT series_id, date_id,
         CASE WHEN regexp_matches(trim(lagged_forward_returns, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_forward_returns, E' \t\n\r') AS DOUBLE) END AS x
  FROM serving_feed
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY arrival_id) = 1
),
ind AS (
  SELECT series_id, date_id,
         CASE WHEN count(x) OVER w5 >= 5 THEN stddev_samp(x) OVER w5 END AS vol_5,
         coalesce(x - lag(x) OVER w, 0) AS d,
         row_number() OVER w AS rn
  FROM s
  WINDOW w AS (PARTITION BY series_id ORDER BY date_id),
         w5 AS (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
rs AS (
  SELECT *, CASE WHEN rn >= 14 THEN 100 - 100 / (1 + avg(greatest(d, 0)) OVER w14 / (avg(greatest(-d, 0)) OVER w14 + 1e-10)) END AS rsi
  FROM ind
  WINDOW w14 AS (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
p AS (
  SELECT r.series_id, r.date_id, r.rsi,
         CASE WHEN f.f IS NOT NULL
              THEN 1 + 0.25 * f.f / power(CASE WHEN r.vol_5 IS NULL OR r.vol_5 <= 1e-5 THEN 0.005 ELSE r.vol_5 END, 2)
         END AS raw
  FROM rs r LEFT JOIN fa f ON f.series_id = r.series_id AND f.date_id = r.date_id
),
damped AS (
  SELECT series_id, date_id, raw,
         CASE WHEN (rsi > 75 AND raw > 1) OR (rsi < 25 AND raw < 1) THEN 1 + (raw - 1) / 2 ELSE raw END AS q
  FROM p
)
SELECT series_id, date_id, raw,
       CASE WHEN q IS NULL THEN NULL WHEN q < 0 THEN 0.0 WHEN q > 2 THEN 2.0 ELSE q END AS position
FROM damped
