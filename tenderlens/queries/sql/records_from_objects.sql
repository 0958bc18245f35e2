-- The readable raw objects, as raw records.
-- uses: raw_json_scan
SELECT * REPLACE (award_amount::VARCHAR AS award_amount), 1 AS run FROM raw_json_scan WHERE NOT is_corrupt
