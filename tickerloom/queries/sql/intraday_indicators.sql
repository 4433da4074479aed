-- uses: final_bars
SELECT symbol, ts,
       coalesce(100 - 100 / (1 + sum(if(close > prev, close - prev, 0)) OVER last_14
                                 / nullif(sum(if(close < prev, prev - close, 0)) OVER last_14, 0)), 100) AS rsi_14,
       avg(greatest(high - low, abs(high - coalesce(prev, open)), abs(low - coalesce(prev, open))))
           OVER last_14 AS atr_14,
       avg(close) OVER last_20 AS sma_20, avg(close) OVER (history ROWS 49 PRECEDING) AS sma_50,
       sma_20 + 2 * list_stddev_samp(list(close) OVER last_20) AS bb_up,
       sma_20 - 2 * list_stddev_samp(list(close) OVER last_20) AS bb_dn,
       sum(close * volume) FILTER (close > 0 AND volume > 0) OVER today
       / sum(volume) FILTER (close > 0 AND volume > 0) OVER today AS vwap
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM final_bars)
WINDOW history AS (PARTITION BY symbol ORDER BY ts), today AS (PARTITION BY symbol, date ORDER BY ts),
       last_14 AS (history ROWS 13 PRECEDING), last_20 AS (history ROWS 19 PRECEDING)
