-- Feed messages that name a symbol and a time, with their market date.
SELECT *, timezone('Asia/Jakarta', ts)::DATE AS date FROM intraday_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL
