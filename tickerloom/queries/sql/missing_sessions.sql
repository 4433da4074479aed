WITH steps AS (
    SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
    FROM fact_daily_ohlcv WHERE isodow(date) <= 5
)
SELECT symbol, min(session) AS gap_start, max(session) AS gap_end, count(*) AS n_sessions
FROM steps JOIN (SELECT DISTINCT date AS session FROM steps) ON session > date AND session < next_date
GROUP BY symbol, date
