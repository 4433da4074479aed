-- uses: risk_history, reward_history, weekly_closes
WITH samples AS (
    SELECT week_start, round(forward_return, 10) AS outcome, rsi_norm, atrp_norm, beta_norm, der_norm, mom_norm,
           trend_norm,
           bb_norm, vol_norm, score AS risk_score, reward_score
    FROM risk_history JOIN reward_history USING (symbol, week_start) JOIN weekly_closes USING (symbol, week_start)
    WHERE forward_return IS NOT NULL
), ranks AS (
    SELECT week_start, factor,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
               (rank() OVER by_outcome + count(*) OVER by_outcome) / 2 AS y
    FROM (UNPIVOT samples ON COLUMNS(* EXCLUDE (week_start, outcome)) INTO NAME factor VALUE value)
    WINDOW by_value AS (PARTITION BY week_start, factor ORDER BY value),
           by_outcome AS (PARTITION BY week_start, factor ORDER BY outcome)
)
SELECT week_start, factor, count(*) AS n_samples,
       if(count(*) >= 5 AND min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 10), 0) AS rank_corr
FROM ranks GROUP BY week_start, factor
