-- uses: populate_indicators, weekly_reward
SELECT symbol, date, count(*) OVER (PARTITION BY symbol) AS n_bars, i.* EXCLUDE (symbol, date), reward_score
FROM populate_indicators i JOIN weekly_reward USING (symbol)
QUALIFY date = max(date) OVER (PARTITION BY symbol)
