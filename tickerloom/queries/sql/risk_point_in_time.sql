-- uses: risk_terms
WITH known AS (
    SELECT symbol, fetch_date, try_cast(value ->> '$' AS DOUBLE) AS ratio
    FROM (SELECT *, try_cast(body AS JSON) -> '$.Highlights.DebtEquity' AS value FROM raw_fundamentals)
    WHERE json_type(value) = 'DOUBLE' OR regexp_full_match(value ->> '$', '-?\d+(\.\d+)?')
    QUALIFY row_number() OVER (PARTITION BY symbol, fetch_date ORDER BY fetched_at DESC, response_id DESC) = 1
), rescored AS (
    SELECT r.*, fetch_date, coalesce(ratio, 1) AS known_der,
           coalesce((known_der - der_low) / nullif(der_high - der_low, 0), 0).greatest(0).least(1) AS known_part,
           round(w_rsi * rsi_part + w_atr * atrp_part + w_beta * beta_part + w_der * known_part, 10) AS known_score
    FROM risk_terms r ASOF LEFT JOIN known k ON k.symbol = r.symbol AND fetch_date <= date
    WHERE view = 'history'
)
SELECT symbol, week_start, fetch_date AS known_since, known_der AS der, round(known_part, 10) AS der_norm,
       known_score AS score,
       CASE WHEN known_score >= 0.6 THEN 'HIGH' WHEN known_score >= 0.3 THEN 'MED' ELSE 'LOW' END AS bucket,
       rescored.score AS stored_score
FROM rescored
