-- uses: plan_status_history
SELECT symbol, date, week_start, status, close, pct_day, position_sz,
       row_number() OVER (ORDER BY status, symbol) AS line_no, line_no <= 30 AS in_digest
FROM plan_status_history JOIN fact_weekly_plan USING (symbol, week_start)
WHERE date = (SELECT max(date) FROM fact_daily_ohlcv)
