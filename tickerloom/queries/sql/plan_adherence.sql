-- uses: planned_trades
SELECT id, t.symbol, week_start,
       CASE WHEN week_start IS NULL THEN 'UNPLANNED'
            WHEN t.entry_price + entry_min + entry_max IS NULL THEN 'UNPRICED'
            WHEN t.entry_price < entry_min THEN 'BELOW'
            WHEN t.entry_price > entry_max THEN 'ABOVE'
            ELSE 'IN_BAND' END AS verdict,
       if(week_start IS NULL, NULL,
          sum(coalesce(t.qty, 0)) OVER (PARTITION BY t.symbol, week_start ORDER BY t.ts_open, id))::BIGINT
              AS qty_so_far,
       qty_so_far > position_sz AS oversized
FROM trade_log t LEFT JOIN planned_trades USING (id)
