-- uses: risk_history
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY sector, from_bucket) AS fraction
FROM (
    SELECT coalesce(d.sector, 'UNKNOWN') AS sector, a.bucket AS from_bucket, coalesce(b.bucket, 'NONE') AS to_bucket,
           count(*) AS n_moves
    FROM risk_history a
    LEFT JOIN risk_history b ON b.symbol = a.symbol AND b.week_start = a.week_start + 7
    LEFT JOIN dim_symbol d ON d.symbol = a.symbol
    WHERE a.week_start < (SELECT max(week_start) FROM risk_history)
    GROUP BY ALL
)
