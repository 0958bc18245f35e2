-- uses: normalized
SELECT * EXCLUDE (date_source) FROM normalized
