WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
i AS (
  SELECT series_id, date_id, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS i,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM h
),
folds AS (
  SELECT series_id, n, n // 6 AS m, j AS fold, n - (5 - j) * (n // 6) AS b
  FROM (SELECT DISTINCT series_id, n FROM i), range(0, 5) t(j)
  WHERE n // 6 > 0
)
SELECT f.series_id, CAST(f.fold AS INTEGER) AS fold,
       min(i.date_id) FILTER (WHERE i.i = 0) AS train_start,
       min(i.date_id) FILTER (WHERE i.i = f.b - 1) AS train_end,
       min(i.date_id) FILTER (WHERE i.i = f.b) AS test_start,
       min(i.date_id) FILTER (WHERE i.i = f.b + f.m - 1) AS test_end
FROM folds f JOIN i ON i.series_id = f.series_id
GROUP BY f.series_id, f.fold
