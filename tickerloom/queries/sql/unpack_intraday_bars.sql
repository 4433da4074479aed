-- uses: price_elements
SELECT response_id, seq, symbol, fetch_date, ts, open, high, low, close, volume FROM price_elements
WHERE kind = 'intraday'
