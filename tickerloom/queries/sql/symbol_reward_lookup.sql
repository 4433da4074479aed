-- uses: reward_history
SELECT symbol, week_start, row_number() OVER (ORDER BY week_start DESC) AS row_no, * EXCLUDE (symbol, week_start, date)
FROM reward_history
WHERE symbol = (SELECT symbol FROM trade_log WHERE symbol IS NOT NULL GROUP BY symbol ORDER BY count(*) DESC,
    symbol LIMIT 1)
