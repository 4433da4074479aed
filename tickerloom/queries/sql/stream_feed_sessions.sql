-- uses: feed_messages
WITH bars AS (
    SELECT symbol, ts, count(DISTINCT msg_id) AS messages,
           coalesce(ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) > INTERVAL 15 MINUTE, true) AS starts_run
    FROM feed_messages GROUP BY symbol, ts
)
SELECT symbol, run_start, max(ts) AS run_end, count(*) AS n_bars, sum(messages)::BIGINT AS n_messages
FROM (SELECT *, max(ts) FILTER (starts_run) OVER (PARTITION BY symbol ORDER BY ts) AS run_start FROM bars)
GROUP BY ALL
