-- uses: rebuild_daily_bars
SELECT * EXCLUDE (kind, n_candidates) FROM rebuild_daily_bars
UNION ALL BY NAME
SELECT * FROM fact_daily_ohlcv ANTI JOIN rebuild_daily_bars USING (symbol, date)
