WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
i AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS i FROM h)
SELECT series_id, date_id,
       coalesce(E1, avg(CASE WHEN i >= 1006 THEN E1 END) OVER (PARTITION BY series_id)) AS E1,
       coalesce(E2, avg(CASE WHEN i >= 1006 THEN E2 END) OVER (PARTITION BY series_id)) AS E2,
       coalesce(E3, avg(CASE WHEN i >= 1006 THEN E3 END) OVER (PARTITION BY series_id)) AS E3,
       coalesce(E4, avg(CASE WHEN i >= 1006 THEN E4 END) OVER (PARTITION BY series_id)) AS E4,
       coalesce(E5, avg(CASE WHEN i >= 1006 THEN E5 END) OVER (PARTITION BY series_id)) AS E5,
       coalesce(E6, avg(CASE WHEN i >= 1006 THEN E6 END) OVER (PARTITION BY series_id)) AS E6,
       coalesce(E7, avg(CASE WHEN i >= 1006 THEN E7 END) OVER (PARTITION BY series_id)) AS E7,
       coalesce(E8, avg(CASE WHEN i >= 1006 THEN E8 END) OVER (PARTITION BY series_id)) AS E8,
       coalesce(E9, avg(CASE WHEN i >= 1006 THEN E9 END) OVER (PARTITION BY series_id)) AS E9,
       coalesce(E10, avg(CASE WHEN i >= 1006 THEN E10 END) OVER (PARTITION BY series_id)) AS E10,
       coalesce(E11, avg(CASE WHEN i >= 1006 THEN E11 END) OVER (PARTITION BY series_id)) AS E11,
       coalesce(E12, avg(CASE WHEN i >= 1006 THEN E12 END) OVER (PARTITION BY series_id)) AS E12,
       coalesce(E13, avg(CASE WHEN i >= 1006 THEN E13 END) OVER (PARTITION BY series_id)) AS E13,
       coalesce(E14, avg(CASE WHEN i >= 1006 THEN E14 END) OVER (PARTITION BY series_id)) AS E14,
       coalesce(E15, avg(CASE WHEN i >= 1006 THEN E15 END) OVER (PARTITION BY series_id)) AS E15,
       coalesce(E16, avg(CASE WHEN i >= 1006 THEN E16 END) OVER (PARTITION BY series_id)) AS E16,
       coalesce(E17, avg(CASE WHEN i >= 1006 THEN E17 END) OVER (PARTITION BY series_id)) AS E17,
       coalesce(E18, avg(CASE WHEN i >= 1006 THEN E18 END) OVER (PARTITION BY series_id)) AS E18,
       coalesce(E19, avg(CASE WHEN i >= 1006 THEN E19 END) OVER (PARTITION BY series_id)) AS E19,
       coalesce(E20, avg(CASE WHEN i >= 1006 THEN E20 END) OVER (PARTITION BY series_id)) AS E20
FROM i
