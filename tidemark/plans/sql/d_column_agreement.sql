WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
)
SELECT market, count(*) AS n_rows,
       sum(CASE WHEN D1 = D2 THEN 1 ELSE 0 END) / count(*) AS agree_share
FROM h GROUP BY market
