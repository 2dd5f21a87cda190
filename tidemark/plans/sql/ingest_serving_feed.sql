-- Typed serving rows: the first arrival per (series_id, date_id); text that is not a
-- trimmed decimal or scientific number gives null, D columns need an integral number.
SELECT
  series_id,
  date_id,
  arrival_id,
  arrived_at,
  CASE WHEN CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D1,
  CASE WHEN CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D2,
  CASE WHEN CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D3,
  CASE WHEN CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D4,
  CASE WHEN CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D5,
  CASE WHEN CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D6,
  CASE WHEN CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D7,
  CASE WHEN CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D8,
  CASE WHEN CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END AS D9,
  CASE WHEN regexp_matches(trim(E1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E1,
  CASE WHEN regexp_matches(trim(E2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E2,
  CASE WHEN regexp_matches(trim(E3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E3,
  CASE WHEN regexp_matches(trim(E4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E4,
  CASE WHEN regexp_matches(trim(E5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E5,
  CASE WHEN regexp_matches(trim(E6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E6,
  CASE WHEN regexp_matches(trim(E7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E7,
  CASE WHEN regexp_matches(trim(E8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E8,
  CASE WHEN regexp_matches(trim(E9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E9,
  CASE WHEN regexp_matches(trim(E10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E10,
  CASE WHEN regexp_matches(trim(E11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E11,
  CASE WHEN regexp_matches(trim(E12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E12,
  CASE WHEN regexp_matches(trim(E13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E13,
  CASE WHEN regexp_matches(trim(E14, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E14, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E14,
  CASE WHEN regexp_matches(trim(E15, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E15, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E15,
  CASE WHEN regexp_matches(trim(E16, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E16, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E16,
  CASE WHEN regexp_matches(trim(E17, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E17, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E17,
  CASE WHEN regexp_matches(trim(E18, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E18, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E18,
  CASE WHEN regexp_matches(trim(E19, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E19, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E19,
  CASE WHEN regexp_matches(trim(E20, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(E20, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS E20,
  CASE WHEN regexp_matches(trim(I1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS I1,
  CASE WHEN regexp_matches(trim(I2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS I2,
  CASE WHEN regexp_matches(trim(I5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS I5,
  CASE WHEN regexp_matches(trim(I7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS I7,
  CASE WHEN regexp_matches(trim(I9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(I9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS I9,
  CASE WHEN regexp_matches(trim(M1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS M1,
  CASE WHEN regexp_matches(trim(M3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS M3,
  CASE WHEN regexp_matches(trim(M11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS M11,
  CASE WHEN regexp_matches(trim(M12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(M12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS M12,
  CASE WHEN regexp_matches(trim(P6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS P6,
  CASE WHEN regexp_matches(trim(P8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS P8,
  CASE WHEN regexp_matches(trim(P9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS P9,
  CASE WHEN regexp_matches(trim(P10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS P10,
  CASE WHEN regexp_matches(trim(P11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS P11,
  CASE WHEN regexp_matches(trim(P12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS P12,
  CASE WHEN regexp_matches(trim(P13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(P13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS P13,
  CASE WHEN regexp_matches(trim(S1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS S1,
  CASE WHEN regexp_matches(trim(S2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS S2,
  CASE WHEN regexp_matches(trim(S3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS S3,
  CASE WHEN regexp_matches(trim(S4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS S4,
  CASE WHEN regexp_matches(trim(S5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS S5,
  CASE WHEN regexp_matches(trim(S11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(S11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS S11,
  CASE WHEN regexp_matches(trim(V2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(V2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS V2,
  CASE WHEN trim(is_scored, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = 'True' THEN true WHEN trim(is_scored, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = 'False' THEN false END AS is_scored,
  CASE WHEN regexp_matches(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lagged_forward_returns,
  CASE WHEN regexp_matches(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lagged_risk_free_rate,
  CASE WHEN regexp_matches(trim(lagged_market_forward_excess_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lagged_market_forward_excess_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lagged_market_forward_excess_returns
FROM serving_feed
QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY arrival_id) = 1
