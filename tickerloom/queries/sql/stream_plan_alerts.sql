-- uses: feed_messages
SELECT DISTINCT ON (symbol, week_start, alert) symbol, week_start, alert, msg_id, ts, received_at
FROM (
    SELECT m.*, week_start, unnest(['ENTRY', 'SL', 'TP1', 'TP2']) AS alert,
           unnest([low <= entry_max AND high >= entry_min, low <= stop_loss, high >= target_1, high >= target_2])
               AS touched
    FROM feed_messages m JOIN fact_weekly_plan p ON p.symbol = m.symbol AND week_start = date_trunc('week', date)
)
WHERE touched
ORDER BY received_at, msg_id
