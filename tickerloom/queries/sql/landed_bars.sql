-- Every daily bar that a landed response offers, with its place in landing order.
-- uses: price_elements
SELECT *, symbol IN (SELECT symbol FROM dim_symbol) AS is_listed, row_number()
       OVER (ORDER BY fetched_at, response_id, seq) AS landing_no
FROM (
    SELECT symbol, fetch_date AS date, first(open ORDER BY seq) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY seq) AS close, coalesce(sum(volume), 0) AS volume, response_id, kind, fetched_at,
               min(seq) AS seq
    FROM price_elements WHERE kind = 'intraday' GROUP BY symbol, fetch_date, response_id, kind, fetched_at
    UNION ALL
    SELECT symbol, date, open, high, low, close, volume, response_id, kind, fetched_at, seq
    FROM price_elements WHERE kind = 'daily' AND date IS NOT NULL
)
