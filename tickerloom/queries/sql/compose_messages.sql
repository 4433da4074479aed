WITH texts AS (
    SELECT DISTINCT response_id, kind, fetch_date,
           [if(json_type(value) = 'VARCHAR', value ->> '$', '')
            FOR value IN json_extract(try_cast(body AS JSON),
                ['$.data[0].message', '$.text', '$.choices[0].message.content'])] AS found,
           list_position([text != '' FOR text IN found], true) AS place
    FROM raw_replies WHERE kind IN ('eod', 'plan')
)
SELECT response_id, kind, fetch_date, coalesce(['data', 'text', 'choices'][place], 'none') AS content_from,
       format(if(kind = 'eod', '📊 EOD Update — {}', '🗓️ Trading Plan — Top 5 R/R (Minggu {})'), fetch_date)
       || E'\n\n' || coalesce(found[place], '(AI kosong)') AS message
FROM texts
