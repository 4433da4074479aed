-- uses: breadth_history, sector_rotation_history
SELECT r.* EXCLUDE (n_bars), date AS as_of, adv, "dec", no_change, adv_dec_ratio,
       b.pct_above_ma20 AS market_above_ma20, b.pct_above_ma50 AS market_above_ma50
FROM sector_rotation_history r
JOIN (FROM breadth_history ORDER BY date DESC LIMIT 1) b ON week_start = date_trunc('week', date)
