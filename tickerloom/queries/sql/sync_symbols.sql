-- uses: listed_shares
SELECT symbol, arg_max(name, landing_no) AS name, arg_max(sector, landing_no) AS sector,
       max(last_synced_at) AS last_synced_at, max(last_fundamentals_at) AS last_fundamentals_at
FROM (SELECT *, 0 AS landing_no FROM dim_symbol UNION ALL BY NAME FROM listed_shares)
GROUP BY symbol
