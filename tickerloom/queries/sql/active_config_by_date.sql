SELECT date, n_bars, w.effective_from AS weights_from, COLUMNS('^w_'), b.effective_from AS bounds_from,
       COLUMNS('_low$|_high$')
FROM (SELECT date, count(*) AS n_bars FROM fact_daily_ohlcv GROUP BY date)
ASOF LEFT JOIN model_config_risk_weights w ON date >= w.effective_from
ASOF LEFT JOIN model_config_norm_params b ON date >= b.effective_from
