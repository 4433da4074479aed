SELECT b.symbol, date, week_start, entry_max >= low AND entry_min <= high AS touched_entry, stop_loss >= low AS hit_sl,
       target_1 <= high AS hit_t1, target_2 <= high AS hit_t2,
       ['TP2', 'TP1', 'SL', 'ENTRY', 'WATCH'][list_position([hit_t2, hit_t1, hit_sl, touched_entry, true], true)]
           AS status,
       close, round((100 * (close - open) / nullif(open, 0))::DECIMAL(38, 10), 2)::DOUBLE AS pct_day
FROM fact_daily_ohlcv b JOIN fact_weekly_plan p ON p.symbol = b.symbol AND date BETWEEN week_start AND week_start + 6
