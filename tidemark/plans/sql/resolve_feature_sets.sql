-- The history columns a feature list may name, in table order.
WITH known AS (
  SELECT * FROM (VALUES ('D1'), ('D2'), ('D3'), ('D4'), ('D5'), ('D6'), ('D7'), ('D8'), ('D9'), ('E1'), ('E2'), ('E3'), ('E4'), ('E5'), ('E6'), ('E7'), ('E8'), ('E9'), ('E10'), ('E11'), ('E12'), ('E13'), ('E14'), ('E15'), ('E16'), ('E17'), ('E18'), ('E19'), ('E20'), ('I1'), ('I2'), ('I5'), ('I7'), ('I9'), ('M1'), ('M3'), ('M11'), ('M12'), ('P6'), ('P8'), ('P9'), ('P10'), ('P11'), ('P12'), ('P13'), ('S1'), ('S2'), ('S3'), ('S4'), ('S5'), ('S11'), ('V2')) AS k(name)
),
named AS (
  SELECT f.set_name, f.position, trim(f.column_name, E' \t\n\r') AS txt, k.name
  FROM feature_sets f LEFT JOIN known k ON upper(k.name) = upper(trim(f.column_name, E' \t\n\r'))
),
hits AS (
  SELECT set_name, name AS canonical, min(position) AS first_pos FROM named WHERE name IS NOT NULL GROUP BY set_name, name
)
SELECT set_name, canonical, CAST(row_number() OVER (PARTITION BY set_name ORDER BY first_pos, canonical) AS INTEGER) AS rank,
       true AS matched
FROM hits
UNION ALL
SELECT DISTINCT set_name, txt AS canonical, CAST(NULL AS INTEGER) AS rank, false AS matched
FROM named WHERE name IS NULL
