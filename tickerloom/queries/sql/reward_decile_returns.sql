-- uses: risk_reward_ranking, weekly_closes
SELECT week_start, decile, count(*) AS n_symbols, count(forward_return) AS n_returns,
       round(avg(forward_return), 10) AS mean_return, avg((forward_return > 0)::INT) AS win_rate
FROM (SELECT *, 1 + 10 * (rr_rank - 1) // count(*) OVER (PARTITION BY week_start) AS decile FROM risk_reward_ranking)
JOIN weekly_closes USING (symbol, week_start)
GROUP BY ALL
