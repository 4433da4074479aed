-- uses: weekly_closes, stored_debt_ratios
SELECT symbol, week_start, date, rsi_14 AS rsi, 100 * atr_14 / nullif(close, 0) AS atrp, 1::DOUBLE AS beta,
       coalesce(der, 1) AS der
FROM weekly_closes LEFT JOIN stored_debt_ratios USING (symbol)
