-- uses: sector_days
SELECT *, CASE WHEN momentum_1w IS NULL THEN 0.5
               ELSE (rank() OVER (PARTITION BY week_start ORDER BY round(momentum_1w, 10) NULLS LAST) - 1)
                    / greatest(count(momentum_1w) OVER (PARTITION BY week_start) - 1, 1) END AS sector_norm
FROM (SELECT week_start, sector, median(change_1w) AS momentum_1w, median(change_4w) AS momentum_4w FROM sector_days
    GROUP BY ALL)
