-- The published awards that pass validation, as raw records.
-- uses: publish_filter
SELECT * REPLACE (award_amount::VARCHAR AS award_amount), 1 AS run
FROM publish_filter
WHERE vendor_name != '' AND agency_name != '' AND regexp_full_match(award_date, '\d{4}-\d\d?-\d\d?')
    AND try_cast(award_date AS DATE) >= DATE '0001-01-01'
