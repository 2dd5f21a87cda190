WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
i AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS i,
             count(*) OVER (PARTITION BY series_id) AS n FROM h),
q AS (
  SELECT series_id,
         quantile_cont(E1, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E1,
         quantile_cont(E2, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E2,
         quantile_cont(E3, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E3,
         quantile_cont(E4, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E4,
         quantile_cont(E5, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E5,
         quantile_cont(E6, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E6,
         quantile_cont(E7, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E7,
         quantile_cont(E8, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E8,
         quantile_cont(E9, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E9,
         quantile_cont(E10, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E10,
         quantile_cont(E11, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E11,
         quantile_cont(E12, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E12,
         quantile_cont(E13, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E13,
         quantile_cont(E14, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E14,
         quantile_cont(E15, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E15,
         quantile_cont(E16, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E16,
         quantile_cont(E17, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E17,
         quantile_cont(E18, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E18,
         quantile_cont(E19, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E19,
         quantile_cont(E20, [0.25, 0.5, 0.75]) FILTER (WHERE i < floor(n * 0.99)) AS q_E20
  FROM i GROUP BY series_id
)
SELECT i.series_id, i.date_id,
       (E1 - q_E1[2]) / coalesce(nullif(q_E1[3] - q_E1[1], 0), 1) AS r_E1,
       (E2 - q_E2[2]) / coalesce(nullif(q_E2[3] - q_E2[1], 0), 1) AS r_E2,
       (E3 - q_E3[2]) / coalesce(nullif(q_E3[3] - q_E3[1], 0), 1) AS r_E3,
       (E4 - q_E4[2]) / coalesce(nullif(q_E4[3] - q_E4[1], 0), 1) AS r_E4,
       (E5 - q_E5[2]) / coalesce(nullif(q_E5[3] - q_E5[1], 0), 1) AS r_E5,
       (E6 - q_E6[2]) / coalesce(nullif(q_E6[3] - q_E6[1], 0), 1) AS r_E6,
       (E7 - q_E7[2]) / coalesce(nullif(q_E7[3] - q_E7[1], 0), 1) AS r_E7,
       (E8 - q_E8[2]) / coalesce(nullif(q_E8[3] - q_E8[1], 0), 1) AS r_E8,
       (E9 - q_E9[2]) / coalesce(nullif(q_E9[3] - q_E9[1], 0), 1) AS r_E9,
       (E10 - q_E10[2]) / coalesce(nullif(q_E10[3] - q_E10[1], 0), 1) AS r_E10,
       (E11 - q_E11[2]) / coalesce(nullif(q_E11[3] - q_E11[1], 0), 1) AS r_E11,
       (E12 - q_E12[2]) / coalesce(nullif(q_E12[3] - q_E12[1], 0), 1) AS r_E12,
       (E13 - q_E13[2]) / coalesce(nullif(q_E13[3] - q_E13[1], 0), 1) AS r_E13,
       (E14 - q_E14[2]) / coalesce(nullif(q_E14[3] - q_E14[1], 0), 1) AS r_E14,
       (E15 - q_E15[2]) / coalesce(nullif(q_E15[3] - q_E15[1], 0), 1) AS r_E15,
       (E16 - q_E16[2]) / coalesce(nullif(q_E16[3] - q_E16[1], 0), 1) AS r_E16,
       (E17 - q_E17[2]) / coalesce(nullif(q_E17[3] - q_E17[1], 0), 1) AS r_E17,
       (E18 - q_E18[2]) / coalesce(nullif(q_E18[3] - q_E18[1], 0), 1) AS r_E18,
       (E19 - q_E19[2]) / coalesce(nullif(q_E19[3] - q_E19[1], 0), 1) AS r_E19,
       (E20 - q_E20[2]) / coalesce(nullif(q_E20[3] - q_E20[1], 0), 1) AS r_E20
FROM i JOIN q USING (series_id)
