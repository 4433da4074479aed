SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, first(open ORDER BY date) AS open,
       max(high) AS high,
       min(low) AS low, last(close ORDER BY date) AS close, coalesce(sum(volume), 0) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM fact_daily_ohlcv)
GROUP BY ALL
