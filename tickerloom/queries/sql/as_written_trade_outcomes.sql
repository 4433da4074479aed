-- uses: trade_outcomes
SELECT *, count(*) OVER (PARTITION BY symbol, week_start) AS n_copies FROM trade_outcomes
