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
tr AS (
  SELECT b.series_id, b.date_id,
         CASE WHEN b.close > 0 THEN (n.close + n.dividend) / b.close - 1 END AS tr
  FROM bars b LEFT JOIN bars n ON n.series_id = b.series_id AND n.date_id = b.date_id + 1
)
SELECT t.series_id,
       count(abs(t.tr - h.forward_returns)) AS n_pairs,
       avg(abs(t.tr - h.forward_returns)) AS mean_abs_gap,
       max(abs(t.tr - h.forward_returns)) AS max_abs_gap
FROM tr t JOIN h ON h.series_id = t.series_id AND h.date_id = t.date_id
GROUP BY t.series_id
