-- The trades that belong to a plan, with that plan's columns.
SELECT t.*, p.* EXCLUDE (symbol)
FROM trade_log t JOIN fact_weekly_plan p
  ON p.symbol = t.symbol AND timezone('Asia/Jakarta', ts_open)::DATE BETWEEN week_start AND week_start + 4
