-- The trades whose profit is known.
SELECT id, symbol, ts_close, (exit_price - entry_price) * qty AS profit
FROM trade_log WHERE symbol IS NOT NULL AND ts_close IS NOT NULL AND profit IS NOT NULL
