-- uses: plan_status_history
SELECT date, count(*) AS n_plans, least(count(*), 30) AS n_lines,
       array_to_string([E'SYMBOL\tSTATUS\tΔ%\tCLOSE'] || list(line ORDER BY status, symbol)[:30], E'\n') AS digest
FROM (
    SELECT *, printf(E'%s\t%s\tΔ%.2f%%\tC:%s', symbol, status, coalesce(pct_day, 0),
                     coalesce(regexp_replace(if(close = 0, 0, close)::VARCHAR, '\.0$', ''), 'null')) AS line
    FROM plan_status_history
)
GROUP BY date
