WITH positions AS (
    SELECT symbol, date, count(*) AS n_open, sum(qty)::BIGINT AS net_qty, sum(entry_price * qty) AS cost
    FROM trade_log JOIN (SELECT DISTINCT date FROM fact_daily_ohlcv)
      ON date >= timezone('Asia/Jakarta', ts_open)::DATE
     AND date < coalesce(timezone('Asia/Jakarta', ts_close)::DATE, 'infinity')
    WHERE symbol IS NOT NULL AND entry_price * qty IS NOT NULL
    GROUP BY ALL
)
SELECT positions.*, close AS mark, net_qty * close - cost AS unrealised
FROM positions ASOF LEFT JOIN (FROM fact_daily_ohlcv WHERE close > 0) USING (symbol, date)
