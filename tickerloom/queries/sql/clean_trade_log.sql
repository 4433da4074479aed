WITH repaired AS (
    SELECT * EXCLUDE (symbol), symbol AS given_symbol,
           regexp_replace(translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                          '\.JK$', '') AS respelt,
           CASE WHEN symbol IN (SELECT symbol FROM dim_symbol) THEN symbol
                WHEN respelt IN (SELECT symbol FROM dim_symbol) THEN respelt END AS listed
    FROM trade_log
), grouped AS (
    SELECT *, min(id) OVER (PARTITION BY listed, ts_open, ts_close, entry_price, exit_price, qty) AS first_id
    FROM repaired
)
SELECT id, given_symbol, listed AS symbol,
       CASE WHEN listed IS NULL THEN 'unknown_symbol' WHEN ts_close < ts_open THEN 'closed_before_open'
            WHEN least(entry_price, exit_price) <= 0 THEN 'bad_price' WHEN first_id < id THEN 'duplicate'
            ELSE 'kept' END AS verdict,
       if(verdict = 'duplicate', first_id, NULL) AS duplicate_of
FROM grouped
