-- uses: closed_trades
WITH totals AS (
    SELECT *, sum(profit) OVER (PARTITION BY symbol ORDER BY ts_close, id) AS symbol_profit,
           sum(profit) OVER (ORDER BY ts_close, id) AS book_profit
    FROM closed_trades
)
SELECT id, symbol, ts_close, profit, symbol_profit,
       greatest(0, max(symbol_profit) OVER (PARTITION BY symbol ORDER BY ts_close, id)) - symbol_profit
           AS symbol_drawdown,
       book_profit, greatest(0, max(book_profit) OVER (ORDER BY ts_close, id)) - book_profit AS book_drawdown
FROM totals
