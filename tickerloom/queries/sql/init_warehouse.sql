-- uses: table_stats
WITH seeds AS (
    SELECT unnest(['model_config_risk_weights', 'model_config_norm_params']) AS table_name,
           unnest([as_of NOT IN (SELECT effective_from FROM model_config_risk_weights),
                   as_of NOT IN (SELECT effective_from FROM model_config_norm_params)]) AS is_added
    FROM (SELECT max(date) AS as_of FROM fact_daily_ohlcv)
)
SELECT table_name AS object_name, 'table' AS object_kind, row_count + if(is_added, 1, 0) AS row_count
FROM table_stats LEFT JOIN seeds USING (table_name)
UNION ALL
SELECT unnest(['fact_tech_indicators', 'fact_weekly_risk', 'fact_weekly_reward', 'fact_breadth_daily',
               'fact_sector_rotation_weekly']), 'table', 0
UNION ALL
VALUES ('v_active_risk_weights', 'view', 1), ('v_active_norm_params', 'view', 1), ('v_risk_reward_score', 'view', 0)
