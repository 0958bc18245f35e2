-- uses: checked
SELECT batch_id, record_index, amount_fault IS NULL AS is_valid, amount_fault AS error_code,
    if(is_valid, NULL, 'award_amount') AS error_field
FROM checked
WHERE payload IS NOT NULL
