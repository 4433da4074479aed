-- uses: planned_trades
SELECT symbol, week_start, count(*) AS n_trades, count(r) AS n_realised, count(*) FILTER (r > 0) AS n_wins,
       round(avg(r), 10) AS mean_r
FROM (
    SELECT *, (exit_price - ifnull(entry_price, (entry_min + entry_max) / 2)) / nullif(entry_min - stop_loss, 0) AS r
    FROM planned_trades
)
GROUP BY ALL
