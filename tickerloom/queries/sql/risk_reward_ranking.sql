-- uses: risk_history, reward_history
SELECT symbol, week_start, score AS risk_score, reward_score, if(score > 0, reward_score / score, NULL) AS rr_ratio,
       row_number() OVER (PARTITION BY week_start ORDER BY reward_score DESC, score, symbol) AS rr_rank
FROM risk_history JOIN reward_history USING (symbol, week_start)
