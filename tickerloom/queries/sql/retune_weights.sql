-- uses: retune_history
SELECT week_start + 14 AS effective_from, week_start, coalesce(n_matched, 0) AS n_matched,
       coalesce(n_samples, 0) AS n_samples,
       coalesce(w_rsi, 0.3) AS w_rsi, coalesce(w_atr, 0.3) AS w_atr, coalesce(w_beta, 0.2) AS w_beta,
       coalesce(w_der, 0.2) AS w_der, coalesce(note, 'no data') AS note
FROM (SELECT date_trunc('week', max(date))::DATE - 7 AS week_start FROM fact_daily_ohlcv)
LEFT JOIN retune_history USING (week_start)
