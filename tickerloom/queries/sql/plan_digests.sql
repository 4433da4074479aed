-- uses: plan_history
SELECT week_start, count(*) AS n_picks,
       E'SYMBOL\tRisk\tReward\tRR\tEntry\tSL\tTP1\tTP2\tSize\n'
       || string_agg(format(E'{}\tR:{}\tW:{}\tRR:{}\tEntry:{}–{}\tSL:{}\tTP1:{}\tTP2:{}\tSz:{}', symbol, risk_score,
           reward_score,
                            rr_ratio, entry_min, entry_max, stop_loss, target_1, target_2, position_sz), E'\n'
                                ORDER BY rr_rank) AS digest
FROM (
    SELECT symbol, week_start, rr_rank, position_sz,
           printf('%.2f', round(coalesce(COLUMNS('_score|_ratio|entry_|stop_|target_'), 0)::DECIMAL(38, 6), 2)::DOUBLE)
    FROM plan_history
)
GROUP BY week_start
