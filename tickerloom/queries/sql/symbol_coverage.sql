SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count(DISTINCT date) AS n_days,
       count(close) AS n_closes
FROM fact_daily_ohlcv GROUP BY symbol
