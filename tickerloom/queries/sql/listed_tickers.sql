-- Listing entries as the weekly sync reads them.
-- uses: listing_entries
SELECT landing_no, trim(item ->> 'Code', E' \t\r\n') AS code,
       coalesce(nullif(string_split(code, '.')[1], ''), code) AS symbol,
       coalesce(nullif(string_split(code, '.')[2], ''), 'JK') AS exchange,
       nullif(item ->> 'Name', '') AS name, nullif(item ->> 'Sector', '') AS sector
FROM listing_entries
WHERE code != '' AND (item ->> 'Type') ILIKE '%stock%'
