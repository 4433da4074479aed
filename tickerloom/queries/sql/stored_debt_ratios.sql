-- The debt ratio of each stored company document, where it is a number.
SELECT symbol,
       CASE WHEN json_type(value) = 'DOUBLE' OR regexp_full_match(value ->> '$', '-?\d+(\.\d+)?')
            THEN try_cast(value ->> '$' AS DOUBLE) END AS der
FROM (SELECT symbol, try_cast(payload AS JSON) -> '$.Highlights.DebtEquity' AS value FROM dim_fundamentals)
