WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
bars AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (
    PARTITION BY series_id, date_id
    ORDER BY (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT DESC,
             close DESC NULLS LAST) = 1
),
b AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC) AS j, date_id FROM bars),
r AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC) AS j, date_id FROM h)
SELECT b.series_id, CAST(b.j AS BIGINT) AS j, b.date_id AS bar_date_id, r.date_id AS hist_date_id,
       b.date_id = r.date_id AS same_date
FROM b JOIN r ON r.series_id = b.series_id AND r.j = b.j
