-- uses: listed_tickers
SELECT kind, symbol, exchange, symbol || '.' || exchange AS ticker, if(kind = 'intraday', '5m', NULL) AS bar_interval,
       if(kind = 'intraday', DATE '2024-06-17', NULL) AS from_date, from_date AS to_date,
       row_number() OVER (PARTITION BY kind ORDER BY symbol, exchange) AS request_no,
           ceil(request_no / 40)::BIGINT AS batch_no
FROM (SELECT 'intraday' AS kind, symbol, 'JK' AS exchange FROM dim_symbol UNION SELECT 'fundamentals', symbol, exchange
    FROM listed_tickers)
