WITH averages AS (
    SELECT symbol, date, list(close) OVER (PARTITION BY symbol ORDER BY date) AS closes,
           list_reduce(closes, lambda mean, x: mean + 2 / 13 * (x - mean)) AS fast,
           list_reduce(closes, lambda mean, x: mean + 2 / 27 * (x - mean)) AS slow
    FROM fact_daily_ohlcv WHERE close IS NOT NULL
), lines AS (
    SELECT symbol, date, fast, slow,
           list_reduce(list(fast - slow) OVER (PARTITION BY symbol ORDER BY date), lambda mean,
               x: mean + 0.2 * (x - mean)) AS signal
    FROM averages
)
SELECT symbol, date, round(fast, 8) AS ema_12, round(slow, 8) AS ema_26, round(fast - slow, 8) AS macd,
       round(signal, 8) AS macd_sig
FROM fact_daily_ohlcv ASOF LEFT JOIN lines USING (symbol, date)
