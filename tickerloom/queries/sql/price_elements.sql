-- The elements of all landed price arrays, with their numbers and date.
WITH elements AS (
    SELECT * EXCLUDE (body, items), generate_subscripts(items, 1) AS seq, unnest(items) AS item
    FROM (SELECT *, try_cast(body AS JSON) -> '$[*]' AS items FROM (SELECT DISTINCT * FROM raw_prices))
    WHERE json_type(try_cast(body AS JSON)) = 'ARRAY'
), typed AS (
    SELECT * EXCLUDE (item), coalesce(nullif(item ->> 'date', ''), item ->> 'Date') AS day,
           [if(json_type(value) = 'DOUBLE' OR regexp_full_match(value ->> '$', '-?\d+(\.\d+)?'),
               try_cast(value ->> '$' AS DOUBLE), NULL)
            FOR value IN json_extract(item, ['$.open', '$.high', '$.low', '$.close', '$.volume', '$.ts'])] AS n
    FROM elements
)
SELECT * EXCLUDE (day, n), if(regexp_full_match(day, '\d{4}-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS date,
       to_timestamp(n[6]) AS ts, n[1] AS open, n[2] AS high, n[3] AS low, n[4] AS close, n[5] AS volume
FROM typed
