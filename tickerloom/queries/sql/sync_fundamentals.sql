-- uses: listed_tickers
WITH seeded AS (
    SELECT symbol, arg_max(name, landing_no) AS name, arg_min(sector, landing_no) AS sector,
           if(max(landing_no) > 0, TIMESTAMPTZ '2024-06-17 01:00:00+00', max(last_synced_at)) AS last_synced_at,
           max(last_fundamentals_at) AS last_fundamentals_at
    FROM (SELECT *, 0 AS landing_no FROM dim_symbol UNION ALL BY NAME FROM listed_tickers)
    GROUP BY symbol
), landed AS (
    SELECT symbol, arg_max(document, (fetched_at, response_id)) AS payload,
           TIMESTAMPTZ '2024-06-17 01:00:00+00' AS synced_at,
           arg_max(nullif(try_cast(document AS JSON) ->> '$.General.Sector', ''), (fetched_at, response_id)) AS sector
    FROM (SELECT *, if(body != '', body, '{}') AS document FROM raw_fundamentals)
    WHERE json_type(try_cast(document AS JSON)) = 'OBJECT'
    GROUP BY symbol
)
SELECT symbol, name, coalesce(landed.sector, seeded.sector) AS sector, last_synced_at,
       coalesce(synced_at, last_fundamentals_at) AS last_fundamentals_at,
           coalesce(landed.payload, stored.payload) AS payload
FROM seeded LEFT JOIN landed USING (symbol) LEFT JOIN dim_fundamentals stored USING (symbol)
