-- uses: final_bars
SELECT symbol, date, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) AS close,
       coalesce(sum(volume), 0) AS volume, count(*) AS n_bars
FROM final_bars GROUP BY ALL
