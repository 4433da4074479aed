-- Priced bars from Monday to Friday, under the week before their own.
SELECT symbol, date_trunc('week', date)::DATE - 7 AS week_start, date AS day, high AS day_high, low AS day_low,
       close AS day_close
FROM fact_daily_ohlcv WHERE isodow(date) <= 5 AND high > 0 AND low > 0 AND close > 0
