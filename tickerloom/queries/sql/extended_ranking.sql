-- uses: risk_terms, rolling_beta, sector_momentum_ranks, weekly_closes, risk_reward_ranking
WITH rescored AS (
    SELECT r.symbol, r.week_start, coalesce(beta_1y, 1) AS beta, coalesce(m.sector_norm, 0.5) AS sector_norm,
           round(w_rsi * rsi_part + w_atr * atrp_part
                 + w_beta * coalesce((coalesce(beta_1y, 1) - beta_low) / nullif(beta_high - beta_low, 0),
                     0).greatest(0).least(1)
                 + w_der * der_part, 10) AS risk_score,
           CASE WHEN risk_score >= 0.6 THEN 'HIGH' WHEN risk_score >= 0.3 THEN 'MED' ELSE 'LOW' END AS bucket,
           round(0.25 * mom + 0.25 * trend + 0.2 * band + 0.15 * coalesce(m.sector_norm, 0.5) + 0.15 * surge,
               10) AS reward_score
    FROM risk_terms r
    JOIN weekly_closes c ON c.symbol = r.symbol AND c.date = r.date
    ASOF LEFT JOIN rolling_beta b ON b.symbol = r.symbol AND b.date <= r.date
    LEFT JOIN dim_symbol d ON d.symbol = r.symbol
    LEFT JOIN sector_momentum_ranks m ON m.week_start = r.week_start AND m.sector = coalesce(d.sector, 'UNKNOWN')
    WHERE view = 'history'
)
SELECT s.*, row_number() OVER (PARTITION BY week_start ORDER BY s.reward_score DESC, s.risk_score, symbol) AS rr_rank,
       d.rr_rank AS default_rank
FROM rescored s JOIN risk_reward_ranking d USING (symbol, week_start)
