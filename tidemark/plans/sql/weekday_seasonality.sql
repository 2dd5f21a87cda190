WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
x AS (
  SELECT market, date_id, forward_returns,
         lag(forward_returns) OVER (PARTITION BY series_id ORDER BY date_id) AS x
  FROM h
),
d AS (
  SELECT x.*, CAST((dayofweek(c.trade_date) + 6) % 7 AS INTEGER) AS weekday
  FROM x JOIN trade_calendar c ON c.date_id = x.date_id
)
SELECT market, weekday, count(*) AS n_rows, avg(forward_returns) AS mean_return, avg(x) AS mean_lagged,
       CASE WHEN count(forward_returns) >= 2 THEN stddev_samp(forward_returns) / sqrt(count(forward_returns)) END AS se_return
FROM d GROUP BY market, weekday
