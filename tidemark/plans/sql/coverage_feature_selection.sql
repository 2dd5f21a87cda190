WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
),
recent AS (
  SELECT market, date_id FROM (SELECT DISTINCT market, date_id FROM h)
  QUALIFY row_number() OVER (PARTITION BY market ORDER BY date_id DESC) <= 800
),
r AS (SELECT h.* FROM h JOIN recent USING (market, date_id)),
u AS (
  UNPIVOT (SELECT market, COLUMNS('^[MEIPVS][0-9]+$')::VARCHAR FROM r)
  ON COLUMNS('^[MEIPVS][0-9]+$') INTO NAME feature VALUE v
),
cnt AS (SELECT market, count(*) AS n FROM r GROUP BY market),
nn AS (SELECT market, feature, count(*) AS present FROM u GROUP BY market, feature),
feats AS (SELECT * FROM (VALUES ('E1'), ('E2'), ('E3'), ('E4'), ('E5'), ('E6'), ('E7'), ('E8'), ('E9'), ('E10'), ('E11'), ('E12'), ('E13'), ('E14'), ('E15'), ('E16'), ('E17'), ('E18'), ('E19'), ('E20'), ('I1'), ('I2'), ('I5'), ('I7'), ('I9'), ('M1'), ('M3'), ('M11'), ('M12'), ('P6'), ('P8'), ('P9'), ('P10'), ('P11'), ('P12'), ('P13'), ('S1'), ('S2'), ('S3'), ('S4'), ('S5'), ('S11'), ('V2')) t(feature))
SELECT c.market, f.feature, 1 - coalesce(nn.present, 0) / c.n AS null_share, 1 - coalesce(nn.present, 0) / c.n < 0.5 AS keep
FROM cnt c CROSS JOIN feats f LEFT JOIN nn ON nn.market = c.market AND nn.feature = f.feature
