-- The sized top five of every week of history, and of the latest week by the latest configuration.
-- uses: risk_terms, reward_history, weekly_closes
WITH ranked AS (
    SELECT view, symbol, week_start,
           row_number() OVER (PARTITION BY view, week_start ORDER BY reward_score DESC, score, symbol) AS rr_rank,
           score AS risk_score, reward_score, if(score > 0, reward_score / score, NULL) AS rr_ratio
    FROM risk_terms JOIN reward_history USING (symbol, week_start)
)
SELECT ranked.*, close AS ref_close,
       greatest(0.98 * close, close - atr_14 / 2) AS entry_min, least(1.02 * close, close + atr_14 / 2) AS entry_max,
       close - 1.5 * atr_14 AS stop_loss, close + 1.5 * atr_14 AS target_1, close + 3 * atr_14 AS target_2,
       round(round(500000 / greatest(entry_min - stop_loss, 0.01)
                   * CASE WHEN risk_score >= 0.6 THEN 0.3 WHEN risk_score >= 0.3 THEN 0.5 ELSE 1 END, 4))::BIGINT
                       AS position_sz
FROM ranked JOIN weekly_closes USING (symbol, week_start)
WHERE rr_rank <= 5 AND close != 0 AND atr_14 != 0
