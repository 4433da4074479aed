-- The last message of each five-minute bar.
-- uses: feed_messages
SELECT DISTINCT ON (symbol, ts) * FROM feed_messages ORDER BY received_at DESC, msg_id DESC
