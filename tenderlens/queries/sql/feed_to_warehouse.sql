-- uses: landed_from_feed as raw_input, warehouse_load
SELECT * FROM warehouse_load
