-- Daily bars with their week, indicators and the measures behind them.
-- uses: indicator_inputs
SELECT *,
       date_trunc('week', date)::DATE AS week_start,
       lag(close, 20) OVER history AS close_20ago,
       coalesce(100 - 100 / (1 + sum(gain) OVER last_14 / nullif(sum(loss) OVER last_14, 0)), 100) AS rsi_14,
       avg(true_range) OVER last_14 AS atr_14,
       avg(close) OVER (history ROWS 19 PRECEDING) AS sma_20,
       avg(close) OVER (history ROWS 49 PRECEDING) AS sma_50,
       sma_20 AS bb_mid, sma_20 + 2 * stddev_20 AS bb_up, sma_20 - 2 * stddev_20 AS bb_dn,
       coalesce(round(close - sma_20, 8) > 0, false) AS above_20,
       coalesce(round(close - sma_50, 8) > 0, false) AS above_50
FROM fact_daily_ohlcv JOIN indicator_inputs USING (symbol, date)
WINDOW history AS (PARTITION BY symbol ORDER BY date), last_14 AS (history ROWS 13 PRECEDING)
