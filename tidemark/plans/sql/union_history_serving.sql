-- Clean history rows and typed first-arrival serving rows, stacked on their shared columns.
WITH h AS (
  SELECT * FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
s AS (
  SELECT * FROM serving_feed
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY arrival_id) = 1
)
SELECT
  series_id,
  date_id,
  'history' AS source,
  D1,
  D2,
  D3,
  D4,
  D5,
  D6,
  D7,
  D8,
  D9,
  CASE WHEN isfinite(E1) THEN E1 END AS E1,
  CASE WHEN isfinite(E2) THEN E2 END AS E2,
  CASE WHEN isfinite(E3) THEN E3 END AS E3,
  CASE WHEN isfinite(E4) THEN E4 END AS E4,
  CASE WHEN isfinite(E5) THEN E5 END AS E5,
  CASE WHEN isfinite(E6) THEN E6 END AS E6,
  CASE WHEN isfinite(E7) THEN E7 END AS E7,
  CASE WHEN isfinite(E8) THEN E8 END AS E8,
  CASE WHEN isfinite(E9) THEN E9 END AS E9,
  CASE WHEN isfinite(E10) THEN E10 END AS E10,
  CASE WHEN isfinite(E11) THEN E11 END AS E11,
  CASE WHEN isfinite(E12) THEN E12 END AS E12,
  CASE WHEN isfinite(E13) THEN E13 END AS E13,
  CASE WHEN isfinite(E14) THEN E14 END AS E14,
  CASE WHEN isfinite(E15) THEN E15 END AS E15,
  CASE WHEN isfinite(E16) THEN E16 END AS E16,
  CASE WHEN isfinite(E17) THEN E17 END AS E17,
  CASE WHEN isfinite(E18) THEN E18 END AS E18,
  CASE WHEN isfinite(E19) THEN E19 END AS E19,
  CASE WHEN isfinite(E20) THEN E20 END AS E20,
  CASE WHEN isfinite(I1) THEN I1 END AS I1,
  CASE WHEN isfinite(I2) THEN I2 END AS I2,
  CASE WHEN isfinite(I5) THEN I5 END AS I5,
  CASE WHEN isfinite(I7) THEN I7 END AS I7,
  CASE WHEN isfinite(I9) THEN I9 END AS I9,
  CASE WHEN isfinite(M1) THEN M1 END AS M1,
  CASE WHEN isfinite(M3) THEN M3 END AS M3,
  CASE WHEN isfinite(M11) THEN M11 END AS M11,
  CASE WHEN isfinite(M12) THEN M12 END AS M12,
  CASE WHEN isfinite(P6) THEN P6 END AS P6,
  CASE WHEN isfinite(P8) THEN P8 END AS P8,
  CASE WHEN isfinite(P9) THEN P9 END AS P9,
  CASE WHEN isfinite(P10) THEN P10 END AS P10,
  CASE WHEN isfinite(P11) THEN P11 END AS P11,
  CASE WHEN isfinite(P12) THEN P12 END AS P12,
  CASE WHEN isfinite(P13) THEN P13 END AS P13,
  CASE WHEN isfinite(S1) THEN S1 END AS S1,
  CASE WHEN isfinite(S2) THEN S2 END AS S2,
  CASE WHEN isfinite(S3) THEN S3 END AS S3,
  CASE WHEN isfinite(S4) THEN S4 END AS S4,
  CASE WHEN isfinite(S5) THEN S5 END AS S5,
  CASE WHEN isfinite(S11) THEN S11 END AS S11,
  CASE WHEN isfinite(V2) THEN V2 END AS V2
FROM h
UNION ALL
SELECT
  series_id,
  date_id,
  'serving' AS source,
  CASE WHEN CASE WHEN regexp_matches(trim(D1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D1,
  CASE WHEN CASE WHEN regexp_matches(trim(D2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D2,
  CASE WHEN CASE WHEN regexp_matches(trim(D3, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D3, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D3, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D3, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D3,
  CASE WHEN CASE WHEN regexp_matches(trim(D4, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D4, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D4, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D4, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D4,
  CASE WHEN CASE WHEN regexp_matches(trim(D5, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D5, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D5, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D5, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D5,
  CASE WHEN CASE WHEN regexp_matches(trim(D6, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D6, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D6, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D6, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D6,
  CASE WHEN CASE WHEN regexp_matches(trim(D7, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D7, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D7, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D7, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D7,
  CASE WHEN CASE WHEN regexp_matches(trim(D8, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D8, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D8, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D8, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D8,
  CASE WHEN CASE WHEN regexp_matches(trim(D9, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, E' \t\n\r') AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D9, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, E' \t\n\r') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D9, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, E' \t\n\r') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D9, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, E' \t\n\r') AS DOUBLE) END AS INTEGER) END AS D9,
  CASE WHEN regexp_matches(trim(E1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E1, E' \t\n\r') AS DOUBLE) END AS E1,
  CASE WHEN regexp_matches(trim(E2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E2, E' \t\n\r') AS DOUBLE) END AS E2,
  CASE WHEN regexp_matches(trim(E3, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E3, E' \t\n\r') AS DOUBLE) END AS E3,
  CASE WHEN regexp_matches(trim(E4, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E4, E' \t\n\r') AS DOUBLE) END AS E4,
  CASE WHEN regexp_matches(trim(E5, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E5, E' \t\n\r') AS DOUBLE) END AS E5,
  CASE WHEN regexp_matches(trim(E6, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E6, E' \t\n\r') AS DOUBLE) END AS E6,
  CASE WHEN regexp_matches(trim(E7, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E7, E' \t\n\r') AS DOUBLE) END AS E7,
  CASE WHEN regexp_matches(trim(E8, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E8, E' \t\n\r') AS DOUBLE) END AS E8,
  CASE WHEN regexp_matches(trim(E9, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E9, E' \t\n\r') AS DOUBLE) END AS E9,
  CASE WHEN regexp_matches(trim(E10, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E10, E' \t\n\r') AS DOUBLE) END AS E10,
  CASE WHEN regexp_matches(trim(E11, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E11, E' \t\n\r') AS DOUBLE) END AS E11,
  CASE WHEN regexp_matches(trim(E12, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E12, E' \t\n\r') AS DOUBLE) END AS E12,
  CASE WHEN regexp_matches(trim(E13, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E13, E' \t\n\r') AS DOUBLE) END AS E13,
  CASE WHEN regexp_matches(trim(E14, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E14, E' \t\n\r') AS DOUBLE) END AS E14,
  CASE WHEN regexp_matches(trim(E15, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E15, E' \t\n\r') AS DOUBLE) END AS E15,
  CASE WHEN regexp_matches(trim(E16, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E16, E' \t\n\r') AS DOUBLE) END AS E16,
  CASE WHEN regexp_matches(trim(E17, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E17, E' \t\n\r') AS DOUBLE) END AS E17,
  CASE WHEN regexp_matches(trim(E18, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E18, E' \t\n\r') AS DOUBLE) END AS E18,
  CASE WHEN regexp_matches(trim(E19, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E19, E' \t\n\r') AS DOUBLE) END AS E19,
  CASE WHEN regexp_matches(trim(E20, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E20, E' \t\n\r') AS DOUBLE) END AS E20,
  CASE WHEN regexp_matches(trim(I1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I1, E' \t\n\r') AS DOUBLE) END AS I1,
  CASE WHEN regexp_matches(trim(I2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I2, E' \t\n\r') AS DOUBLE) END AS I2,
  CASE WHEN regexp_matches(trim(I5, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I5, E' \t\n\r') AS DOUBLE) END AS I5,
  CASE WHEN regexp_matches(trim(I7, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I7, E' \t\n\r') AS DOUBLE) END AS I7,
  CASE WHEN regexp_matches(trim(I9, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I9, E' \t\n\r') AS DOUBLE) END AS I9,
  CASE WHEN regexp_matches(trim(M1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M1, E' \t\n\r') AS DOUBLE) END AS M1,
  CASE WHEN regexp_matches(trim(M3, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M3, E' \t\n\r') AS DOUBLE) END AS M3,
  CASE WHEN regexp_matches(trim(M11, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M11, E' \t\n\r') AS DOUBLE) END AS M11,
  CASE WHEN regexp_matches(trim(M12, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M12, E' \t\n\r') AS DOUBLE) END AS M12,
  CASE WHEN regexp_matches(trim(P6, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P6, E' \t\n\r') AS DOUBLE) END AS P6,
  CASE WHEN regexp_matches(trim(P8, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P8, E' \t\n\r') AS DOUBLE) END AS P8,
  CASE WHEN regexp_matches(trim(P9, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P9, E' \t\n\r') AS DOUBLE) END AS P9,
  CASE WHEN regexp_matches(trim(P10, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P10, E' \t\n\r') AS DOUBLE) END AS P10,
  CASE WHEN regexp_matches(trim(P11, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P11, E' \t\n\r') AS DOUBLE) END AS P11,
  CASE WHEN regexp_matches(trim(P12, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P12, E' \t\n\r') AS DOUBLE) END AS P12,
  CASE WHEN regexp_matches(trim(P13, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P13, E' \t\n\r') AS DOUBLE) END AS P13,
  CASE WHEN regexp_matches(trim(S1, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S1, E' \t\n\r') AS DOUBLE) END AS S1,
  CASE WHEN regexp_matches(trim(S2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S2, E' \t\n\r') AS DOUBLE) END AS S2,
  CASE WHEN regexp_matches(trim(S3, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S3, E' \t\n\r') AS DOUBLE) END AS S3,
  CASE WHEN regexp_matches(trim(S4, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S4, E' \t\n\r') AS DOUBLE) END AS S4,
  CASE WHEN regexp_matches(trim(S5, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S5, E' \t\n\r') AS DOUBLE) END AS S5,
  CASE WHEN regexp_matches(trim(S11, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S11, E' \t\n\r') AS DOUBLE) END AS S11,
  CASE WHEN regexp_matches(trim(V2, E' \t\n\r'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(V2, E' \t\n\r') AS DOUBLE) END AS V2
FROM s
