-- uses: trade_outcomes, risk_history
SELECT symbol, week_start, trade_id, COLUMNS('_norm$'), r_multiple
FROM trade_outcomes JOIN risk_history USING (symbol, week_start)
WHERE r_multiple IS NOT NULL
