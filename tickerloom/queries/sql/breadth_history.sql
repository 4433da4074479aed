-- uses: measured_bars
SELECT date, count(*) AS n_bars, count(*) FILTER (close > prev_close) AS adv,
       count(*) FILTER (close < prev_close) AS "dec",
       count(*) FILTER (close = prev_close) AS no_change, adv / nullif("dec", 0) AS adv_dec_ratio,
       avg(above_20::INT) AS pct_above_ma20, avg(above_50::INT) AS pct_above_ma50
FROM measured_bars GROUP BY date
