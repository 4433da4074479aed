-- uses: trade_outcomes, risk_history, tuning_samples
WITH matched AS (
    SELECT week_start, count(score) AS n_matched
    FROM trade_outcomes LEFT JOIN risk_history USING (symbol, week_start) GROUP BY ALL
), fitted AS (
    SELECT week_start, count(*) AS n,
           if(count(*) >= 5 AND count(DISTINCT r_multiple) > 1 AND count(DISTINCT COLUMNS('_norm$')) > 1,
              round(corr(r_multiple, COLUMNS('_norm$')), 10), 0)
    FROM tuning_samples GROUP BY week_start
), weighted AS (
    SELECT week_start, n_matched, coalesce(n, 0) AS n_samples,
           [coalesce(c, 0) FOR c IN [rsi_norm, atrp_norm, beta_norm, der_norm]] AS corrs,
           list_sum([greatest(c, 0) FOR c IN corrs]) AS total,
           [(greatest(c, 0) / if(total = 0, 1, total)).greatest(0.1).least(0.5) FOR c IN corrs] AS limited,
           list_sum(limited) AS limited_total,
           if(n_samples < 5, [0.3, 0.3, 0.2, 0.2], [x / limited_total FOR x IN limited]) AS w
    FROM matched LEFT JOIN fitted USING (week_start)
)
SELECT week_start, week_start + 14 AS effective_from, n_matched, n_samples,
       corrs[1] AS corr_rsi, corrs[2] AS corr_atr, corrs[3] AS corr_beta, corrs[4] AS corr_der,
       w[1] AS w_rsi, w[2] AS w_atr, w[3] AS w_beta, w[4] AS w_der,
       CASE WHEN n_samples >= 5 THEN 'auto-tuned via tradelog' WHEN n_matched > 0 THEN 'few samples'
           ELSE 'no data' END AS note
FROM weighted
