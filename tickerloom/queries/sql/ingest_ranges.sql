SELECT symbol, max(date) AS last_date, coalesce(last_date + 1, DATE '2000-01-02') AS from_date,
       DATE '2024-06-17' AS to_date,
       greatest(to_date - from_date + 1, 0) AS n_days
FROM (SELECT symbol FROM dim_symbol UNION SELECT '^JKSE')
LEFT JOIN (FROM fact_daily_ohlcv WHERE date <= DATE '2024-06-17') USING (symbol)
GROUP BY symbol
