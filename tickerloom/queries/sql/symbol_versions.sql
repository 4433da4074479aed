-- uses: listed_shares
WITH states AS (
    SELECT DISTINCT symbol, fetch_date, arg_max(COLUMNS('^(name|sector)$'), (fetch_date, landing_no))
           OVER (PARTITION BY symbol ORDER BY fetch_date)
    FROM listed_shares
), changes AS (
    FROM states QUALIFY [name, sector] IS DISTINCT FROM lag([name, sector])
        OVER (PARTITION BY symbol ORDER BY fetch_date)
)
SELECT symbol, fetch_date AS valid_from, lead(fetch_date) OVER versions AS valid_to, row_number()
       OVER versions AS version_no, name, sector
FROM changes
WINDOW versions AS (PARTITION BY symbol ORDER BY fetch_date)
