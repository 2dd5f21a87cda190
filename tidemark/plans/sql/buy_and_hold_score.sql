WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
rows AS (SELECT series_id, forward_returns AS r, risk_free_rate AS rf, 1.0 AS p FROM h
         WHERE forward_returns IS NOT NULL AND risk_free_rate IS NOT NULL),
parts AS (
  SELECT series_id, count(*) AS n,
         stddev_samp(rf * (1 - p) + p * r) AS sd_s, stddev_samp(r) AS sd_r,
         exp(sum(ln(1 + (rf * (1 - p) + p * r - rf))) / count(*)) - 1 AS g_es,
         exp(sum(ln(1 + (r - rf))) / count(*)) - 1 AS g_er
  FROM rows GROUP BY series_id
),
scored AS (
  SELECT *,
         CASE WHEN n >= 2 AND sd_s <> 0 THEN sqrt(252) * g_es / sd_s END AS sharpe,
         CASE WHEN sd_r = 0 THEN 1.0 ELSE 1 + greatest(0, sd_s / sd_r - 1.2) END AS vol_penalty,
         1 + power(greatest(0, 25200 * (g_er - g_es)), 2) / 100 AS return_penalty
  FROM parts
),
final AS (
  SELECT *, CASE WHEN sharpe IS NOT NULL THEN least(sharpe / (vol_penalty * return_penalty), 1e6) END AS score
  FROM scored
),
extra AS (
  SELECT series_id, exp(sum(ln(1 + r)) / count(*)) - 1 AS geo_mean, stddev_samp(r) * sqrt(252) * 100 AS ann_vol
  FROM rows GROUP BY series_id
)
SELECT f.series_id, f.n AS n_rows, e.geo_mean, e.ann_vol, f.g_er AS excess_geo,
       f.sharpe, f.vol_penalty, f.return_penalty, f.score
FROM final f JOIN extra e USING (series_id)
