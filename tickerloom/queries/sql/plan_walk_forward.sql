-- uses: plan_history, trading_weeks
SELECT p.symbol, p.week_start + 7 AS trade_week, rr_rank, coalesce(n_days, 0) AS n_bars, min_low, max_high,
       CASE WHEN n_bars = 0 THEN 'NO_BARS'
            WHEN max_high >= round(target_2, 6) THEN 'TP2'
            WHEN max_high >= round(target_1, 6) THEN 'TP1'
            WHEN min_low <= round(stop_loss, 6) THEN 'SL'
            WHEN min_low <= round(entry_max, 6) AND max_high >= round(entry_min, 6) THEN 'ENTRY'
            ELSE 'WATCH' END AS outcome,
       if(last_close > 0 AND ref_close > 0, last_close / ref_close - 1, NULL) AS week_return
FROM plan_history p LEFT JOIN trading_weeks w ON w.symbol = p.symbol AND w.week_start = p.week_start + 7
