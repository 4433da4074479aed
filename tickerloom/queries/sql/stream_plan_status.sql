-- uses: plan_status_history
SELECT symbol, date, week_start, status, pct_day FROM plan_status_history
