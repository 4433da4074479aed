-- uses: symbol_coverage
SELECT symbol, if(last_date IS NULL, 'no_bars', 'stale') AS reason, last_date,
       (SELECT max(date) FROM fact_daily_ohlcv) - last_date AS days_behind
FROM dim_symbol LEFT JOIN symbol_coverage USING (symbol)
WHERE last_date IS NULL OR last_date < (SELECT date_trunc('week', max(date)) FROM fact_daily_ohlcv)
