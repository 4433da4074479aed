-- Listing entries as the daily sync reads them.
-- uses: listing_entries
SELECT fetch_date, landing_no,
       coalesce(nullif(item ->> 'Code', ''), nullif(item ->> 'code', '')) AS code,
       if(code = '.JK', code, regexp_replace(code, '\.JK', '')) AS symbol,
       coalesce(nullif(item ->> 'Name', ''), nullif(item ->> 'name', '')) AS name,
       coalesce(nullif(item ->> 'Sector', ''), nullif(item ->> 'sector', '')) AS sector
FROM listing_entries
WHERE code IS NOT NULL AND coalesce(nullif(item ->> 'Type', ''), item ->> 'type') ILIKE '%stock%'
