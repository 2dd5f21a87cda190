WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
i AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS i,
             count(*) OVER (PARTITION BY series_id) AS n FROM h),
t AS (SELECT *, i < floor(n * 0.99) AS tr FROM i)
SELECT series_id, date_id,
       (E1 - avg(CASE WHEN tr THEN E1 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E1 END) OVER s, 0), 1) AS z_E1,
       (E2 - avg(CASE WHEN tr THEN E2 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E2 END) OVER s, 0), 1) AS z_E2,
       (E3 - avg(CASE WHEN tr THEN E3 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E3 END) OVER s, 0), 1) AS z_E3,
       (E4 - avg(CASE WHEN tr THEN E4 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E4 END) OVER s, 0), 1) AS z_E4,
       (E5 - avg(CASE WHEN tr THEN E5 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E5 END) OVER s, 0), 1) AS z_E5,
       (E6 - avg(CASE WHEN tr THEN E6 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E6 END) OVER s, 0), 1) AS z_E6,
       (E7 - avg(CASE WHEN tr THEN E7 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E7 END) OVER s, 0), 1) AS z_E7,
       (E8 - avg(CASE WHEN tr THEN E8 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E8 END) OVER s, 0), 1) AS z_E8,
       (E9 - avg(CASE WHEN tr THEN E9 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E9 END) OVER s, 0), 1) AS z_E9,
       (E10 - avg(CASE WHEN tr THEN E10 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E10 END) OVER s, 0), 1) AS z_E10,
       (E11 - avg(CASE WHEN tr THEN E11 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E11 END) OVER s, 0), 1) AS z_E11,
       (E12 - avg(CASE WHEN tr THEN E12 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E12 END) OVER s, 0), 1) AS z_E12,
       (E13 - avg(CASE WHEN tr THEN E13 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E13 END) OVER s, 0), 1) AS z_E13,
       (E14 - avg(CASE WHEN tr THEN E14 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E14 END) OVER s, 0), 1) AS z_E14,
       (E15 - avg(CASE WHEN tr THEN E15 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E15 END) OVER s, 0), 1) AS z_E15,
       (E16 - avg(CASE WHEN tr THEN E16 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E16 END) OVER s, 0), 1) AS z_E16,
       (E17 - avg(CASE WHEN tr THEN E17 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E17 END) OVER s, 0), 1) AS z_E17,
       (E18 - avg(CASE WHEN tr THEN E18 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E18 END) OVER s, 0), 1) AS z_E18,
       (E19 - avg(CASE WHEN tr THEN E19 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E19 END) OVER s, 0), 1) AS z_E19,
       (E20 - avg(CASE WHEN tr THEN E20 END) OVER s) / coalesce(nullif(stddev_pop(CASE WHEN tr THEN E20 END) OVER s, 0), 1) AS z_E20
FROM t WINDOW s AS (PARTITION BY series_id)
