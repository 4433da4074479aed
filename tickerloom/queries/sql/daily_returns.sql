-- Each bar's return on the symbol's preceding bar.
SELECT symbol, date, if(close > 0 AND lag(close) OVER history > 0, close / lag(close) OVER history - 1, NULL) AS ret
FROM fact_daily_ohlcv
WINDOW history AS (PARTITION BY symbol ORDER BY date)
