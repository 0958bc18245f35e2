-- uses: warehouse_rows
SELECT * EXCLUDE (too_long) FROM warehouse_rows WHERE too_long IS NULL
