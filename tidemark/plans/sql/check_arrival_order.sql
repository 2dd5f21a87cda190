WITH d AS (
  SELECT series_id, date_id, min(arrived_at) AS first_arrival, count(*) AS copies
  FROM serving_feed GROUP BY series_id, date_id
)
SELECT series_id, date_id, first_arrival,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY first_arrival, date_id) AS INTEGER) AS arrival_rank,
       coalesce(max(first_arrival) OVER (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                <= first_arrival, true) AS in_order,
       copies
FROM d
