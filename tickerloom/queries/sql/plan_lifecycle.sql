-- uses: plan_status_history
WITH days AS (
    SELECT *, min(date) FILTER (touched_entry) OVER (PARTITION BY symbol, week_start) AS entry_date,
           date >= entry_date AND status IN ('TP2', 'TP1', 'SL') AS exits
    FROM plan_status_history WHERE isodow(date) <= 5
), weeks AS (
    SELECT symbol, week_start, entry_date, count(*) AS n_days, min(date) FILTER (exits) AS exit_date,
           arg_min(status, date) FILTER (exits) AS exit_status
    FROM days GROUP BY ALL
)
SELECT symbol, week_start, coalesce(n_days, 0) AS n_bars, entry_date, exit_date,
       coalesce(exit_status, CASE WHEN entry_date IS NOT NULL THEN 'OPEN' WHEN n_bars > 0 THEN 'MISSED'
           ELSE 'NO_BARS' END) AS outcome,
       CASE outcome WHEN 'TP2' THEN target_2 WHEN 'TP1' THEN target_1 WHEN 'SL' THEN stop_loss END AS exit_level
FROM fact_weekly_plan LEFT JOIN weeks USING (symbol, week_start)
