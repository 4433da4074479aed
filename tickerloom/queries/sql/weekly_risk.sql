-- uses: risk_terms
SELECT symbol, week_start, round(COLUMNS('(.*)_part'), 10) AS '\1_norm', score, bucket
FROM risk_terms WHERE view = 'latest'
