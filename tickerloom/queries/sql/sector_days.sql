-- Monday-to-Friday bars with their sector and momentum.
-- uses: measured_bars
SELECT week_start, coalesce(sector, 'UNKNOWN') AS sector, above_20, above_50,
       close / nullif(close_5ago, 0) - 1 AS change_1w, close / nullif(close_20ago, 0) - 1 AS change_4w
FROM measured_bars LEFT JOIN dim_symbol USING (symbol)
WHERE isodow(date) <= 5
