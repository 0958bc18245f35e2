-- uses: warehouse_rows
SELECT * FROM warehouse_rows WHERE too_long IS NOT NULL
