-- uses: risk_reward_ranking
SELECT symbol, week_start, row_number() OVER (ORDER BY week_start DESC, symbol) AS row_no, entry_min, entry_max,
       stop_loss,
       target_1, target_2, position_sz, thesis, risk_score, reward_score, rr_rank
FROM fact_weekly_plan LEFT JOIN risk_reward_ranking USING (symbol, week_start)
