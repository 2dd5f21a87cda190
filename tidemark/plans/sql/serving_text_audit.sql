-- Per text column of the serving feed, every row counted: empty cells, padded cells
-- and non-empty cells that do not parse for the column's type.
SELECT 'D1' AS column_name, count(*) AS n_rows,
       count_if((D1 IS NULL OR length(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D1 IS NULL OR length(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D1) AS n_padded,
       count_if(NOT (D1 IS NULL OR length(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D2' AS column_name, count(*) AS n_rows,
       count_if((D2 IS NULL OR length(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D2 IS NULL OR length(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D2) AS n_padded,
       count_if(NOT (D2 IS NULL OR length(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D3' AS column_name, count(*) AS n_rows,
       count_if((D3 IS NULL OR length(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D3 IS NULL OR length(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D3) AS n_padded,
       count_if(NOT (D3 IS NULL OR length(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D4' AS column_name, count(*) AS n_rows,
       count_if((D4 IS NULL OR length(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D4 IS NULL OR length(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D4) AS n_padded,
       count_if(NOT (D4 IS NULL OR length(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D5' AS column_name, count(*) AS n_rows,
       count_if((D5 IS NULL OR length(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D5 IS NULL OR length(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D5) AS n_padded,
       count_if(NOT (D5 IS NULL OR length(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D6' AS column_name, count(*) AS n_rows,
       count_if((D6 IS NULL OR length(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D6 IS NULL OR length(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D6) AS n_padded,
       count_if(NOT (D6 IS NULL OR length(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D7' AS column_name, count(*) AS n_rows,
       count_if((D7 IS NULL OR length(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D7 IS NULL OR length(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D7) AS n_padded,
       count_if(NOT (D7 IS NULL OR length(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D8' AS column_name, count(*) AS n_rows,
       count_if((D8 IS NULL OR length(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D8 IS NULL OR length(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D8) AS n_padded,
       count_if(NOT (D8 IS NULL OR length(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'D9' AS column_name, count(*) AS n_rows,
       count_if((D9 IS NULL OR length(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (D9 IS NULL OR length(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> D9) AS n_padded,
       count_if(NOT (D9 IS NULL OR length(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND CASE WHEN CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END = floor(CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(D9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS INTEGER) END IS NULL) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E1' AS column_name, count(*) AS n_rows,
       count_if((E1 IS NULL OR length(trim(E1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E1 IS NULL OR length(trim(E1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E1) AS n_padded,
       count_if(NOT (E1 IS NULL OR length(trim(E1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E2' AS column_name, count(*) AS n_rows,
       count_if((E2 IS NULL OR length(trim(E2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E2 IS NULL OR length(trim(E2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E2) AS n_padded,
       count_if(NOT (E2 IS NULL OR length(trim(E2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E3' AS column_name, count(*) AS n_rows,
       count_if((E3 IS NULL OR length(trim(E3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E3 IS NULL OR length(trim(E3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E3) AS n_padded,
       count_if(NOT (E3 IS NULL OR length(trim(E3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E4' AS column_name, count(*) AS n_rows,
       count_if((E4 IS NULL OR length(trim(E4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E4 IS NULL OR length(trim(E4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E4) AS n_padded,
       count_if(NOT (E4 IS NULL OR length(trim(E4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E5' AS column_name, count(*) AS n_rows,
       count_if((E5 IS NULL OR length(trim(E5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E5 IS NULL OR length(trim(E5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E5) AS n_padded,
       count_if(NOT (E5 IS NULL OR length(trim(E5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E6' AS column_name, count(*) AS n_rows,
       count_if((E6 IS NULL OR length(trim(E6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E6 IS NULL OR length(trim(E6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E6) AS n_padded,
       count_if(NOT (E6 IS NULL OR length(trim(E6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E7' AS column_name, count(*) AS n_rows,
       count_if((E7 IS NULL OR length(trim(E7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E7 IS NULL OR length(trim(E7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E7) AS n_padded,
       count_if(NOT (E7 IS NULL OR length(trim(E7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E8' AS column_name, count(*) AS n_rows,
       count_if((E8 IS NULL OR length(trim(E8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E8 IS NULL OR length(trim(E8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E8) AS n_padded,
       count_if(NOT (E8 IS NULL OR length(trim(E8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E9' AS column_name, count(*) AS n_rows,
       count_if((E9 IS NULL OR length(trim(E9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E9 IS NULL OR length(trim(E9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E9) AS n_padded,
       count_if(NOT (E9 IS NULL OR length(trim(E9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E10' AS column_name, count(*) AS n_rows,
       count_if((E10 IS NULL OR length(trim(E10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E10 IS NULL OR length(trim(E10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E10) AS n_padded,
       count_if(NOT (E10 IS NULL OR length(trim(E10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E11' AS column_name, count(*) AS n_rows,
       count_if((E11 IS NULL OR length(trim(E11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E11 IS NULL OR length(trim(E11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E11) AS n_padded,
       count_if(NOT (E11 IS NULL OR length(trim(E11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E12' AS column_name, count(*) AS n_rows,
       count_if((E12 IS NULL OR length(trim(E12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E12 IS NULL OR length(trim(E12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E12) AS n_padded,
       count_if(NOT (E12 IS NULL OR length(trim(E12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E13' AS column_name, count(*) AS n_rows,
       count_if((E13 IS NULL OR length(trim(E13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E13 IS NULL OR length(trim(E13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E13) AS n_padded,
       count_if(NOT (E13 IS NULL OR length(trim(E13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E14' AS column_name, count(*) AS n_rows,
       count_if((E14 IS NULL OR length(trim(E14, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E14 IS NULL OR length(trim(E14, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E14, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E14) AS n_padded,
       count_if(NOT (E14 IS NULL OR length(trim(E14, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E14, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E15' AS column_name, count(*) AS n_rows,
       count_if((E15 IS NULL OR length(trim(E15, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E15 IS NULL OR length(trim(E15, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E15, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E15) AS n_padded,
       count_if(NOT (E15 IS NULL OR length(trim(E15, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E15, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E16' AS column_name, count(*) AS n_rows,
       count_if((E16 IS NULL OR length(trim(E16, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E16 IS NULL OR length(trim(E16, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E16, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E16) AS n_padded,
       count_if(NOT (E16 IS NULL OR length(trim(E16, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E16, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E17' AS column_name, count(*) AS n_rows,
       count_if((E17 IS NULL OR length(trim(E17, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E17 IS NULL OR length(trim(E17, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E17, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E17) AS n_padded,
       count_if(NOT (E17 IS NULL OR length(trim(E17, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E17, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E18' AS column_name, count(*) AS n_rows,
       count_if((E18 IS NULL OR length(trim(E18, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E18 IS NULL OR length(trim(E18, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E18, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E18) AS n_padded,
       count_if(NOT (E18 IS NULL OR length(trim(E18, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E18, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E19' AS column_name, count(*) AS n_rows,
       count_if((E19 IS NULL OR length(trim(E19, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E19 IS NULL OR length(trim(E19, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E19, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E19) AS n_padded,
       count_if(NOT (E19 IS NULL OR length(trim(E19, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E19, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'E20' AS column_name, count(*) AS n_rows,
       count_if((E20 IS NULL OR length(trim(E20, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (E20 IS NULL OR length(trim(E20, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(E20, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> E20) AS n_padded,
       count_if(NOT (E20 IS NULL OR length(trim(E20, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(E20, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'I1' AS column_name, count(*) AS n_rows,
       count_if((I1 IS NULL OR length(trim(I1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (I1 IS NULL OR length(trim(I1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(I1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> I1) AS n_padded,
       count_if(NOT (I1 IS NULL OR length(trim(I1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(I1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'I2' AS column_name, count(*) AS n_rows,
       count_if((I2 IS NULL OR length(trim(I2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (I2 IS NULL OR length(trim(I2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(I2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> I2) AS n_padded,
       count_if(NOT (I2 IS NULL OR length(trim(I2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(I2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'I5' AS column_name, count(*) AS n_rows,
       count_if((I5 IS NULL OR length(trim(I5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (I5 IS NULL OR length(trim(I5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(I5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> I5) AS n_padded,
       count_if(NOT (I5 IS NULL OR length(trim(I5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(I5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'I7' AS column_name, count(*) AS n_rows,
       count_if((I7 IS NULL OR length(trim(I7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (I7 IS NULL OR length(trim(I7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(I7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> I7) AS n_padded,
       count_if(NOT (I7 IS NULL OR length(trim(I7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(I7, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'I9' AS column_name, count(*) AS n_rows,
       count_if((I9 IS NULL OR length(trim(I9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (I9 IS NULL OR length(trim(I9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(I9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> I9) AS n_padded,
       count_if(NOT (I9 IS NULL OR length(trim(I9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(I9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'M1' AS column_name, count(*) AS n_rows,
       count_if((M1 IS NULL OR length(trim(M1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (M1 IS NULL OR length(trim(M1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(M1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> M1) AS n_padded,
       count_if(NOT (M1 IS NULL OR length(trim(M1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(M1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'M3' AS column_name, count(*) AS n_rows,
       count_if((M3 IS NULL OR length(trim(M3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (M3 IS NULL OR length(trim(M3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(M3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> M3) AS n_padded,
       count_if(NOT (M3 IS NULL OR length(trim(M3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(M3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'M11' AS column_name, count(*) AS n_rows,
       count_if((M11 IS NULL OR length(trim(M11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (M11 IS NULL OR length(trim(M11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(M11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> M11) AS n_padded,
       count_if(NOT (M11 IS NULL OR length(trim(M11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(M11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'M12' AS column_name, count(*) AS n_rows,
       count_if((M12 IS NULL OR length(trim(M12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (M12 IS NULL OR length(trim(M12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(M12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> M12) AS n_padded,
       count_if(NOT (M12 IS NULL OR length(trim(M12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(M12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'P6' AS column_name, count(*) AS n_rows,
       count_if((P6 IS NULL OR length(trim(P6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (P6 IS NULL OR length(trim(P6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(P6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> P6) AS n_padded,
       count_if(NOT (P6 IS NULL OR length(trim(P6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(P6, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'P8' AS column_name, count(*) AS n_rows,
       count_if((P8 IS NULL OR length(trim(P8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (P8 IS NULL OR length(trim(P8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(P8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> P8) AS n_padded,
       count_if(NOT (P8 IS NULL OR length(trim(P8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(P8, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'P9' AS column_name, count(*) AS n_rows,
       count_if((P9 IS NULL OR length(trim(P9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (P9 IS NULL OR length(trim(P9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(P9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> P9) AS n_padded,
       count_if(NOT (P9 IS NULL OR length(trim(P9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(P9, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'P10' AS column_name, count(*) AS n_rows,
       count_if((P10 IS NULL OR length(trim(P10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (P10 IS NULL OR length(trim(P10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(P10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> P10) AS n_padded,
       count_if(NOT (P10 IS NULL OR length(trim(P10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(P10, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'P11' AS column_name, count(*) AS n_rows,
       count_if((P11 IS NULL OR length(trim(P11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (P11 IS NULL OR length(trim(P11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(P11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> P11) AS n_padded,
       count_if(NOT (P11 IS NULL OR length(trim(P11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(P11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'P12' AS column_name, count(*) AS n_rows,
       count_if((P12 IS NULL OR length(trim(P12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (P12 IS NULL OR length(trim(P12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(P12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> P12) AS n_padded,
       count_if(NOT (P12 IS NULL OR length(trim(P12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(P12, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'P13' AS column_name, count(*) AS n_rows,
       count_if((P13 IS NULL OR length(trim(P13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (P13 IS NULL OR length(trim(P13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(P13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> P13) AS n_padded,
       count_if(NOT (P13 IS NULL OR length(trim(P13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(P13, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'S1' AS column_name, count(*) AS n_rows,
       count_if((S1 IS NULL OR length(trim(S1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (S1 IS NULL OR length(trim(S1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(S1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> S1) AS n_padded,
       count_if(NOT (S1 IS NULL OR length(trim(S1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(S1, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'S2' AS column_name, count(*) AS n_rows,
       count_if((S2 IS NULL OR length(trim(S2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (S2 IS NULL OR length(trim(S2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(S2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> S2) AS n_padded,
       count_if(NOT (S2 IS NULL OR length(trim(S2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(S2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'S3' AS column_name, count(*) AS n_rows,
       count_if((S3 IS NULL OR length(trim(S3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (S3 IS NULL OR length(trim(S3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(S3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> S3) AS n_padded,
       count_if(NOT (S3 IS NULL OR length(trim(S3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(S3, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'S4' AS column_name, count(*) AS n_rows,
       count_if((S4 IS NULL OR length(trim(S4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (S4 IS NULL OR length(trim(S4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(S4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> S4) AS n_padded,
       count_if(NOT (S4 IS NULL OR length(trim(S4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(S4, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'S5' AS column_name, count(*) AS n_rows,
       count_if((S5 IS NULL OR length(trim(S5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (S5 IS NULL OR length(trim(S5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(S5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> S5) AS n_padded,
       count_if(NOT (S5 IS NULL OR length(trim(S5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(S5, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'S11' AS column_name, count(*) AS n_rows,
       count_if((S11 IS NULL OR length(trim(S11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (S11 IS NULL OR length(trim(S11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(S11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> S11) AS n_padded,
       count_if(NOT (S11 IS NULL OR length(trim(S11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(S11, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'V2' AS column_name, count(*) AS n_rows,
       count_if((V2 IS NULL OR length(trim(V2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (V2 IS NULL OR length(trim(V2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(V2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> V2) AS n_padded,
       count_if(NOT (V2 IS NULL OR length(trim(V2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(V2, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'is_scored' AS column_name, count(*) AS n_rows,
       count_if((is_scored IS NULL OR length(trim(is_scored, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (is_scored IS NULL OR length(trim(is_scored, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(is_scored, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> is_scored) AS n_padded,
       count_if(NOT (is_scored IS NULL OR length(trim(is_scored, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(is_scored, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('True', 'False')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'lagged_forward_returns' AS column_name, count(*) AS n_rows,
       count_if((lagged_forward_returns IS NULL OR length(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (lagged_forward_returns IS NULL OR length(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> lagged_forward_returns) AS n_padded,
       count_if(NOT (lagged_forward_returns IS NULL OR length(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(lagged_forward_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'lagged_risk_free_rate' AS column_name, count(*) AS n_rows,
       count_if((lagged_risk_free_rate IS NULL OR length(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (lagged_risk_free_rate IS NULL OR length(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> lagged_risk_free_rate) AS n_padded,
       count_if(NOT (lagged_risk_free_rate IS NULL OR length(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(lagged_risk_free_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
UNION ALL
SELECT 'lagged_market_forward_excess_returns' AS column_name, count(*) AS n_rows,
       count_if((lagged_market_forward_excess_returns IS NULL OR length(trim(lagged_market_forward_excess_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0)) AS n_empty,
       count_if(NOT (lagged_market_forward_excess_returns IS NULL OR length(trim(lagged_market_forward_excess_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND trim(lagged_market_forward_excess_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> lagged_market_forward_excess_returns) AS n_padded,
       count_if(NOT (lagged_market_forward_excess_returns IS NULL OR length(trim(lagged_market_forward_excess_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 0) AND NOT regexp_matches(trim(lagged_market_forward_excess_returns, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_bad
FROM serving_feed
