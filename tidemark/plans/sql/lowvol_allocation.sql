WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
lv AS (
  SELECT series_id, date_id, forward_returns, risk_free_rate,
         CASE WHEN count(forward_returns) OVER w = 80 THEN stddev_samp(forward_returns) OVER w ELSE 0.04 END AS v
  FROM h WINDOW w AS (PARTITION BY series_id ORDER BY date_id ROWS BETWEEN 80 PRECEDING AND 1 PRECEDING)
),
pos AS (SELECT *, least(greatest(1 + 45 * (0.006 - v), 0), 2) AS position FROM lv)
SELECT series_id, date_id, v, position FROM pos
