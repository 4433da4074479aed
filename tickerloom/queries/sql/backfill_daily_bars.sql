-- uses: landed_bars
SELECT DISTINCT ON (symbol, date) symbol, date, open, high, low, close, volume,
       coalesce(last_date, DATE '2000-01-01') AS high_water
FROM landed_bars LEFT JOIN (SELECT symbol, max(date) AS last_date FROM fact_daily_ohlcv GROUP BY symbol) USING (symbol)
WHERE kind = 'daily' AND (is_listed OR symbol = '^JKSE') AND date > high_water
ORDER BY landing_no DESC
