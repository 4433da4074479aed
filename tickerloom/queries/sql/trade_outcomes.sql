-- uses: planned_trades, trading_weeks
SELECT symbol, week_start, id AS trade_id, ifnull(entry_price, (entry_min + entry_max) / 2) AS fill_price,
       entry_min - stop_loss AS risk_per_share, min_low, max_high,
       ['EXIT', 'NO_FILL', 'TP2', 'TP1', 'SL', 'NONE'][list_position(
           [exit_price IS NOT NULL, fill_price IS NULL, max_high >= target_2, max_high >= target_1,
               min_low <= stop_loss, true],
           true)] AS basis,
       if(basis IN ('NO_FILL', 'NONE'), 0,
          MAP {'EXIT': exit_price - fill_price, 'TP2': 3, 'TP1': 1.5,
              'SL': -1}[basis] / nullif(risk_per_share, 0)) AS r_multiple
FROM fact_weekly_plan
LEFT JOIN (SELECT symbol, week_start, id, entry_price, exit_price FROM planned_trades) USING (symbol, week_start)
LEFT JOIN trading_weeks USING (symbol, week_start)
