-- uses: final_bars
SELECT ts, coalesce(d.sector, 'UNKNOWN') AS sector, count(*) AS n_bars, count(*) FILTER (close > open) AS adv,
       count(*) FILTER (close < open) AS "dec", count(*) FILTER (close = open) AS no_change,
       adv / nullif("dec", 0) AS adv_dec_ratio, coalesce(sum(volume), 0) AS volume
FROM final_bars LEFT JOIN dim_symbol d USING (symbol)
GROUP BY 1, 2
