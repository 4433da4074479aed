-- uses: plan_history, next_week_bars, weekly_closes
WITH days AS (
    SELECT *, bool_or(day_low <= round(entry_max, 6) AND day_high >= round(entry_min, 6))
                  OVER (PARTITION BY symbol, week_start ORDER BY day) AS held,
           CASE WHEN day_high >= round(target_2, 6) THEN round(target_2, 6)
                WHEN day_high >= round(target_1, 6) THEN round(target_1, 6)
                WHEN day_low <= round(stop_loss, 6) THEN round(stop_loss, 6) END AS level
    FROM plan_history LEFT JOIN next_week_bars USING (symbol, week_start)
), picks AS (
    SELECT week_start, position_sz * (
               coalesce(arg_min(level, day) FILTER (held), arg_max(day_close, day) FILTER (held)) - ref_close
           ) / 1e8 AS gain
    FROM days GROUP BY symbol, week_start, position_sz, ref_close
), weeks AS (
    SELECT week_start, count(*) AS n_picks, count(gain) AS n_filled, coalesce(sum(gain), 0) AS total,
           1e8 * product(1 + total) OVER (ORDER BY week_start) AS equity
    FROM picks GROUP BY week_start
)
SELECT week_start + 7 AS trade_week, n_picks, n_filled, round(total, 12) AS week_return, equity,
       round(1 - equity / greatest(1e8, max(equity) OVER (ORDER BY week_start)), 12) AS drawdown,
       forward_return AS index_return
FROM weeks LEFT JOIN (FROM weekly_closes WHERE symbol = '^JKSE') USING (week_start)
