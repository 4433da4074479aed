-- uses: sized_picks
SELECT * EXCLUDE (view, ref_close), 'Top-5 R/R pick; validasi MA20/50 + volume' AS thesis, 'Top-5 R/R auto' AS notes
FROM sized_picks
WHERE view = 'latest' AND week_start = (SELECT date_trunc('week', max(date)) FROM fact_daily_ohlcv)
