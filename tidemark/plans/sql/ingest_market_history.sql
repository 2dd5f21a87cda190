-- One current row per (series_id, date_id): the latest load; NaN and infinities become null.
SELECT
       series_id,
       market,
       date_id,
       loaded_at,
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
       CASE WHEN isfinite(V2) THEN V2 END AS V2,
       CASE WHEN isfinite(forward_returns) THEN forward_returns END AS forward_returns,
       CASE WHEN isfinite(risk_free_rate) THEN risk_free_rate END AS risk_free_rate,
       CASE WHEN isfinite(market_forward_excess_returns) THEN market_forward_excess_returns END AS market_forward_excess_returns
FROM market_history
QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY loaded_at DESC) = 1
