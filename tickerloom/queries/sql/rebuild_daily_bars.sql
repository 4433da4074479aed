-- uses: landed_bars
SELECT DISTINCT ON (symbol, date) symbol, date, open, high, low, close, volume, response_id, kind,
       count(*) OVER (PARTITION BY symbol, date) AS n_candidates
FROM landed_bars WHERE is_listed OR symbol = '^JKSE'
ORDER BY landing_no DESC
