-- uses: feed_messages
SELECT DISTINCT ON (id) id, t.symbol, msg_id, ts AS quote_ts, close AS quote_price,
       10000 * (entry_price - close) / close AS slippage_bps
FROM trade_log t JOIN feed_messages m
  ON m.symbol = t.symbol AND date = timezone('Asia/Jakarta', ts_open)::DATE AND received_at <= ts_open
WHERE entry_price > 0 AND close > 0
ORDER BY ts DESC, received_at DESC, msg_id DESC
