-- The elements of all landed listing arrays, numbered in landing order.
SELECT fetch_date, item, row_number() OVER (ORDER BY fetched_at, response_id, seq) AS landing_no
FROM (
    SELECT * EXCLUDE (body, items), generate_subscripts(items, 1) AS seq, unnest(items) AS item
    FROM (SELECT *, try_cast(body AS JSON) -> '$[*]' AS items FROM raw_listings)
    WHERE json_type(try_cast(body AS JSON)) = 'ARRAY'
)
