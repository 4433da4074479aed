-- Unrounded risk norms beside their configuration: that of each week's date, and for each symbol's
-- last week also that of the latest date.
-- uses: risk_features
SELECT f.*, COLUMNS('^w_|_low$|_high$'),
       coalesce((rsi - rsi_low) / nullif(rsi_high - rsi_low, 0), 0).greatest(0).least(1) AS rsi_part,
       coalesce((atrp - atrp_low) / nullif(atrp_high - atrp_low, 0), 0).greatest(0).least(1) AS atrp_part,
       coalesce((beta - beta_low) / nullif(beta_high - beta_low, 0), 0).greatest(0).least(1) AS beta_part,
       coalesce((der - der_low) / nullif(der_high - der_low, 0), 0).greatest(0).least(1) AS der_part,
       round(w_rsi * rsi_part + w_atr * atrp_part + w_beta * beta_part + w_der * der_part, 10) AS score,
       CASE WHEN score >= 0.6 THEN 'HIGH' WHEN score >= 0.3 THEN 'MED' ELSE 'LOW' END AS bucket
FROM (
    SELECT *, 'history' AS view, date AS config_date FROM risk_features
    UNION ALL
    SELECT *, 'latest', (SELECT max(date) FROM fact_daily_ohlcv) FROM risk_features
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
) f
ASOF JOIN model_config_norm_params b ON config_date >= b.effective_from
ASOF JOIN model_config_risk_weights w ON config_date >= w.effective_from
