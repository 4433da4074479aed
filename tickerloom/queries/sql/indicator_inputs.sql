SELECT symbol, date,
       lag(close) OVER history AS prev_close,
       lag(close, 5) OVER history AS close_5ago,
       greatest(high - low, abs(high - coalesce(prev_close, open)),
           abs(low - coalesce(prev_close, open))) AS true_range,
       CASE WHEN close > prev_close THEN close - prev_close ELSE 0 END AS gain,
       CASE WHEN close < prev_close THEN prev_close - close ELSE 0 END AS loss,
       list_stddev_samp(list(close) OVER (history ROWS 19 PRECEDING)) AS stddev_20,
       avg(volume) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS volume_20
FROM fact_daily_ohlcv
WINDOW history AS (PARTITION BY symbol ORDER BY date)
