-- uses: scored
SELECT object_key, vendor_name, award_amount, vendor_cents / vendor_count / 100 AS vendor_avg_award,
    flag_modification_inflation
FROM scored
