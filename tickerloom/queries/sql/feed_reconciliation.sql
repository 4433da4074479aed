-- uses: landed_bars, stream_daily_bars
WITH polled AS (SELECT DISTINCT ON (symbol, date) * FROM landed_bars WHERE kind = 'intraday' ORDER BY landing_no DESC)
SELECT symbol, date,
       CASE WHEN p.volume IS NULL THEN 'feed_only' WHEN f.volume IS NULL THEN 'polled_only'
            WHEN [f.open, f.high, f.low, f.close] IS DISTINCT FROM [p.open, p.high, p.low, p.close] THEN 'price_differs'
            WHEN f.volume != p.volume THEN 'volume_differs' ELSE 'match' END AS verdict,
       f.close AS feed_close, p.close AS polled_close, f.volume AS feed_volume, p.volume AS polled_volume
FROM stream_daily_bars f FULL JOIN polled p USING (symbol, date)
WHERE date IN (SELECT date FROM stream_daily_bars INTERSECT SELECT date FROM polled)
