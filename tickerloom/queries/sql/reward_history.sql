-- uses: weekly_closes
SELECT symbol, week_start, date, round(mom, 10) AS mom_norm, round(trend, 10) AS trend_norm,
       round(band, 10) AS bb_norm, round(surge, 10) AS vol_norm, 0.5::DOUBLE AS sector_norm,
       round(0.25 * mom + 0.25 * trend + 0.2 * band + 0.075 + 0.15 * surge, 10) AS reward_score
FROM weekly_closes
