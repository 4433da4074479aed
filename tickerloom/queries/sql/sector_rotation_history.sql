-- uses: sector_days
SELECT week_start, sector, count(*) AS n_bars, avg(above_20::INT) AS pct_above_ma20,
       avg(above_50::INT) AS pct_above_ma50,
       median(change_1w) AS momentum_1w
FROM sector_days GROUP BY ALL
