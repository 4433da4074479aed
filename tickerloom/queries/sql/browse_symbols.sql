SELECT *, row_number() OVER (ORDER BY symbol) AS row_no FROM dim_symbol
