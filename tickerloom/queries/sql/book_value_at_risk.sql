-- uses: open_exposure, daily_returns
WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM fact_daily_ohlcv GROUP BY date
), positions AS (
    SELECT symbol, date, day_no, coalesce(sector, 'UNKNOWN') AS sector, net_qty * mark AS value
    FROM open_exposure JOIN days USING (date) LEFT JOIN dim_symbol USING (symbol) WHERE mark IS NOT NULL
), losses AS (
    SELECT positions.date, sector, count(*) AS n_positions, sum(value) AS exposure,
           -sum(value * coalesce(ret, 0)) AS loss
    FROM positions JOIN days past ON past.day_no BETWEEN positions.day_no - 251 AND positions.day_no
    LEFT JOIN daily_returns moves ON moves.symbol = positions.symbol AND moves.date = past.date
    GROUP BY positions.date, past.date, ROLLUP (sector)
), worst AS (
    SELECT *, count(*) OVER (PARTITION BY date, sector) AS n_scenarios FROM losses
    QUALIFY row_number() OVER (PARTITION BY date, sector ORDER BY loss DESC) <= ceil(n_scenarios / 20)
)
SELECT date, if(sector IS NULL, 'book', 'sector') AS grain, sector, n_positions, max(exposure) AS exposure,
       n_scenarios, round(min(loss), 6) AS var_95, round(avg(loss), 6) AS shortfall_95
FROM worst GROUP BY ALL
