-- uses: checked
SELECT batch_id, record_index, date_fault IS NULL AS is_valid, date_fault AS error_code,
    if(is_valid, NULL, 'award_date') AS error_field
FROM checked
WHERE payload IS NOT NULL
