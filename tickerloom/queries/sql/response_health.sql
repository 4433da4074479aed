WITH responses AS (
    SELECT source, expected, fetch_date, response_id, body, try_cast(body AS JSON) AS doc, count(*) AS landings
    FROM (
        SELECT kind AS source, 'ARRAY' AS expected, * FROM raw_prices
        UNION ALL BY NAME SELECT 'listing' AS source, 'ARRAY' AS expected, * FROM raw_listings
        UNION ALL BY NAME SELECT 'fundamentals' AS source, 'OBJECT' AS expected, * FROM raw_fundamentals
    )
    GROUP BY ALL
)
SELECT source, fetch_date,
       CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'missing' WHEN doc IS NULL THEN 'malformed'
            WHEN json_exists(doc, '$.error') THEN 'error' WHEN json_type(doc) != expected THEN 'wrong_shape'
            WHEN json(doc)::VARCHAR IN ('[]', '{}') THEN 'empty' ELSE 'ok' END AS outcome,
       count(*) AS n_responses, sum(landings - 1)::BIGINT AS n_repeats,
           coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes
FROM responses GROUP BY ALL
