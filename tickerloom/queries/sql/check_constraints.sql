-- uses: table_stats
WITH names AS (
    SELECT table_name FROM table_stats UNION SELECT 'intraday_bars'
), keyed AS (
    SELECT 'dim_symbol' AS table_name, symbol AS row_key, symbol FROM dim_symbol
    UNION ALL SELECT 'dim_fundamentals', symbol, symbol FROM dim_fundamentals
    UNION ALL SELECT 'fact_daily_ohlcv', date || symbol, symbol FROM fact_daily_ohlcv
    UNION ALL SELECT 'fact_weekly_plan', week_start || symbol, symbol FROM fact_weekly_plan
    UNION ALL SELECT 'trade_log', id::VARCHAR, symbol FROM trade_log
    UNION ALL SELECT 'model_config_risk_weights', effective_from::VARCHAR, NULL FROM model_config_risk_weights
    UNION ALL SELECT 'model_config_norm_params', effective_from::VARCHAR, NULL FROM model_config_norm_params
    UNION ALL SELECT 'intraday_bars', epoch_us(ts) || ' ' || symbol, symbol FROM intraday_bars
), counted AS (
    FROM names NATURAL LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS copies FROM keyed)
)
SELECT table_name, 'primary_key' AS rule, count(copies) AS n_rows,
       count(copies) FILTER (row_key IS NULL OR copies > 1) AS n_violations
FROM counted GROUP BY table_name
UNION ALL
SELECT table_name, 'foreign_key', count(copies), count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM dim_symbol))
FROM counted WHERE table_name != 'dim_symbol' AND table_name NOT LIKE 'model_config%' GROUP BY table_name
UNION ALL
SELECT 'model_config_risk_weights', 'not_null', count(*), count(*) - count(w_rsi + w_atr + w_beta + w_der)
FROM model_config_risk_weights
