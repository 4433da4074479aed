-- uses: risk_history, weekly_closes, next_week_bars
WITH days AS (
    SELECT *, round(close - atr_14 * stop_pct / 100, 6) AS stop, round(close + atr_14 * target_pct / 100, 6) AS target,
           CASE WHEN day_high >= target THEN 'target' WHEN day_low <= stop THEN 'stop' END AS reached
    FROM risk_history JOIN weekly_closes USING (symbol, week_start, date) JOIN next_week_bars USING (symbol, week_start),
         range(50, 301, 50) stops(stop_pct), range(50, 301, 50) targets(target_pct)
    WHERE close > 0 AND atr_14 > 0
), samples AS (
    SELECT bucket, stop_pct, target_pct, arg_min(reached, day) AS ending,
           (CASE ending WHEN 'target' THEN target WHEN 'stop' THEN stop ELSE arg_max(day_close, day) END - close)
               / (atr_14 * stop_pct / 100) AS r
    FROM days GROUP BY symbol, week_start, bucket, stop_pct, target_pct, stop, target, close, atr_14
)
SELECT bucket, stop_pct, target_pct, count(*) AS n_samples, count(*) FILTER (ending = 'target') AS n_target,
       count(*) FILTER (ending = 'stop') AS n_stop, round(avg(r), 10) AS mean_r
FROM samples GROUP BY ALL
