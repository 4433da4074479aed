-- Each symbol's Monday-to-Friday extremes and last close.
SELECT symbol, date_trunc('week', date)::DATE AS week_start, count(*) AS n_days, min(low) AS min_low,
       max(high) AS max_high,
       last(close ORDER BY date) AS last_close
FROM fact_daily_ohlcv WHERE isodow(date) <= 5 GROUP BY ALL
