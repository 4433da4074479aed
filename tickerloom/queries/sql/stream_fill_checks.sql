-- uses: final_bars
SELECT id, ts, t.symbol, entry_price, low, high,
       CASE WHEN entry_price + low + high IS NULL THEN 'UNPRICED' WHEN entry_price < low THEN 'BELOW'
            WHEN entry_price > high THEN 'ABOVE' ELSE 'INSIDE' END AS verdict
FROM trade_log t JOIN final_bars b ON b.symbol = t.symbol AND epoch_us(ts_open) - epoch_us(ts) BETWEEN 0 AND 299999999
