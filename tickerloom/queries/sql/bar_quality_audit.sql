-- uses: indicator_inputs
SELECT symbol, date, issue, close
FROM (
    SELECT *, unnest(['missing_value', 'non_positive_price', 'negative_volume', 'high_below_low', 'outside_range',
           'weekend', 'jump']) AS issue,
           unnest([open + high + low + close + volume IS NULL,
                   open <= 0 OR high <= 0 OR low <= 0 OR close <= 0,
                   volume < 0,
                   high < low,
                   high >= low AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high),
                   isodow(date) > 5,
                   close > 0 AND prev_close > 0 AND greatest(close, prev_close) >= 2 * least(close, prev_close)])
                       AS found
    FROM fact_daily_ohlcv JOIN indicator_inputs USING (symbol, date)
)
WHERE found
