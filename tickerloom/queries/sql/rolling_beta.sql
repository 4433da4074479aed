-- uses: daily_returns
SELECT s.symbol, date, count(s.ret + i.ret) OVER last_year AS n_pairs,
       if(n_pairs >= 20 AND count(DISTINCT i.ret + 0 * s.ret) OVER last_year > 1,
          round(regr_slope(s.ret, i.ret) OVER last_year, 8), NULL) AS beta_1y
FROM daily_returns s JOIN (FROM daily_returns WHERE symbol = '^JKSE') i USING (date)
WINDOW last_year AS (PARTITION BY s.symbol ORDER BY date ROWS 251 PRECEDING)
