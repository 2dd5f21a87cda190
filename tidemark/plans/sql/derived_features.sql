WITH h AS (
  SELECT series_id, market, date_id, loaded_at, COLUMNS('^D[0-9]$'),
         CASE WHEN isfinite(COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$'))
              THEN COLUMNS('^([EIMPSV][0-9]+|forward_returns|risk_free_rate|market_forward_excess_returns)$') END
  FROM market_history
  QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
)
SELECT series_id, date_id, I2 - I1 AS U1,
       CASE WHEN (I2 + I9 + I7) / 3 <> 0 THEN M11 / ((I2 + I9 + I7) / 3) END AS U2,
       CASE WHEN S1 + 1e-6 <> 0 THEN S2 / (S1 + 1e-6) END AS U3,
       E2 * E3 AS U4, P9 + P10 + P12 AS U5, E1 * M1 AS EM
FROM h
