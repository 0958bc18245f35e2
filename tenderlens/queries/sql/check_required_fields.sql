-- uses: checked
SELECT batch_id, record_index, field_fault IS NULL AS is_valid, field_fault AS error_code, unfilled AS error_field
FROM checked
WHERE payload IS NOT NULL
