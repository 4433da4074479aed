-- uses: reward_history, weekly_closes
WITH grid AS (
    FROM range(10, 60, 10) a(w_mom), range(10, 60, 10) b(w_trend), range(10, 60, 10) c(w_bb), range(10, 60, 10) d(w_vol)
    WHERE w_mom + w_trend + w_bb + w_vol = 100
), picks AS (
    SELECT grid.*, symbol, week_start FROM grid, reward_history
    QUALIFY row_number() OVER (
        PARTITION BY w_mom, w_trend, w_bb, week_start
        ORDER BY round(w_mom * mom_norm + w_trend * trend_norm + w_bb * bb_norm + w_vol * vol_norm, 9) DESC,
            symbol) <= 5
)
SELECT w_mom, w_trend, w_bb, w_vol, count(symbol) AS n_picks, count(forward_return) AS n_returns,
       avg(forward_return) AS mean_return, avg((forward_return > 0)::INT) AS win_rate
FROM grid NATURAL LEFT JOIN picks LEFT JOIN weekly_closes USING (symbol, week_start)
GROUP BY ALL
