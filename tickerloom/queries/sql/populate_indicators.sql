-- uses: measured_bars
SELECT symbol, date, rsi_14, atr_14, sma_20, sma_50, bb_mid, bb_up, bb_dn FROM measured_bars
