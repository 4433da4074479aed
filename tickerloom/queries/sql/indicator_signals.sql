-- uses: measured_bars
WITH rounded AS (
    SELECT symbol, date, round(COLUMNS('^(close|rsi_14|sma_.*|bb_.*)$'), 6),
           if(close > 0 AND lead(close, 5) OVER history > 0, lead(close, 5) OVER history / close - 1, NULL) AS return_5
    FROM measured_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
), conditions AS (
    SELECT symbol, date, return_5,
           unnest(['golden_cross', 'death_cross', 'overbought', 'oversold', 'above_band', 'below_band']) AS signal,
           unnest([sma_20 > sma_50, sma_20 < sma_50, rsi_14 > 70, rsi_14 < 30, close > bb_up, close < bb_dn]) AS holds
    FROM rounded
)
SELECT symbol, date, signal, return_5 FROM conditions
QUALIFY holds AND NOT lag(holds) OVER (PARTITION BY symbol, signal ORDER BY date)
