WITH bars AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (
    PARTITION BY series_id, date_id
    ORDER BY (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT DESC,
             close DESC NULLS LAST) = 1
)
SELECT series_id, date_id, open, high, low, close, dividend, volume,
       coalesce(close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND low <= high
                AND low <= close AND close <= high AND close > 0, false) AS valid
FROM bars
