-- uses: sized_picks
SELECT * EXCLUDE (view) FROM sized_picks WHERE view = 'history'
