-- uses: reward_history
SELECT * EXCLUDE (date) FROM reward_history QUALIFY date = max(date) OVER (PARTITION BY symbol)
