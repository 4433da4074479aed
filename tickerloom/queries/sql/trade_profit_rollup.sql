-- uses: closed_trades
SELECT CASE WHEN sector IS NULL AND week_start IS NULL THEN 'total' WHEN sector IS NULL THEN 'week'
            WHEN week_start IS NULL THEN 'sector' ELSE 'sector_week' END AS grain,
       sector, week_start, count(*) AS n_trades, count(*) FILTER (result > 0) AS n_wins, sum(result) AS profit,
       coalesce(sum(result) FILTER (result > 0), 0) AS gross_gain,
           coalesce(sum(result) FILTER (result < 0), 0) AS gross_loss
FROM (
    SELECT coalesce(sector, 'UNKNOWN') AS sector, date_trunc('week',
           timezone('Asia/Jakarta', ts_close))::DATE AS week_start,
           profit AS result
    FROM closed_trades LEFT JOIN dim_symbol USING (symbol)
)
GROUP BY CUBE (sector, week_start) HAVING count(*) > 0
