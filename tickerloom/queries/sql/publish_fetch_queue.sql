WITH today AS (
    SELECT max(fetch_date) AS as_of FROM raw_prices
), tries AS (
    SELECT symbol, fetch_date, response_id, json_type(try_cast(body AS JSON)) AS shape
    FROM raw_prices SEMI JOIN dim_symbol USING (symbol) WHERE kind = 'intraday'
    UNION SELECT symbol, as_of, NULL, NULL FROM dim_symbol, today
)
SELECT 'intraday' AS kind, symbol, fetch_date AS from_date, fetch_date AS to_date,
       if(count(response_id) = 0, 'new', 'retry') AS reason, count(response_id) AS n_tries
FROM tries GROUP BY symbol, fetch_date HAVING count(*) FILTER (shape = 'ARRAY') = 0
UNION ALL
SELECT 'daily', '^JKSE', high_water + 1, as_of, 'index', 0
FROM today, (
    SELECT coalesce(max(date), DATE '2000-01-01') AS high_water
    FROM fact_daily_ohlcv, today WHERE symbol = '^JKSE' AND date <= as_of
)
WHERE high_water < as_of
