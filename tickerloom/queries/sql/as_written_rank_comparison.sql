-- uses: risk_reward_ranking, weekly_closes
SELECT symbol, week_start, risk_score, reward_score,
       round(0.25 * trend + 0.2 * band + 0.075, 10) AS literal_reward, rr_rank,
       row_number() OVER (PARTITION BY week_start ORDER BY literal_reward DESC, risk_score, symbol) AS literal_rank,
       if(rr_rank <= 5, if(literal_rank <= 5, 'both', 'repaired_only'),
           if(literal_rank <= 5, 'literal_only', 'neither')) AS top5
FROM risk_reward_ranking JOIN weekly_closes USING (symbol, week_start)
