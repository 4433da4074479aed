SELECT 'dim_symbol' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS n_symbols, NULL::DATE AS latest_date
FROM dim_symbol
UNION ALL SELECT 'dim_fundamentals', count(*), count(DISTINCT symbol), NULL FROM dim_fundamentals
UNION ALL SELECT 'fact_daily_ohlcv', count(*), count(DISTINCT symbol), max(date) FROM fact_daily_ohlcv
UNION ALL SELECT 'fact_weekly_plan', count(*), count(DISTINCT symbol), max(week_start) FROM fact_weekly_plan
UNION ALL SELECT 'trade_log', count(*), count(DISTINCT symbol), timezone('Asia/Jakarta', max(ts_open))::DATE
FROM trade_log
UNION ALL SELECT 'model_config_risk_weights', count(*), NULL, max(effective_from) FROM model_config_risk_weights
UNION ALL SELECT 'model_config_norm_params', count(*), NULL, max(effective_from) FROM model_config_norm_params
