-- uses: checked
SELECT batch_id, record_index, error_code IS NULL AS is_valid, error_code,
    CASE error_code WHEN field_fault THEN unfilled WHEN amount_fault THEN 'award_amount'
        WHEN date_fault THEN 'award_date' END AS error_field,
    CASE error_code
        WHEN 'undecodable' THEN 'Message is not base64 of a UTF-8 JSON object, or lacks its id or sequence number'
        WHEN 'missing_field' THEN 'Missing required field: ' || error_field
        WHEN 'empty_field' THEN 'Empty value for required field: ' || error_field
        WHEN 'amount_not_numeric' THEN 'Not a decimal number: ' || error_field
        WHEN 'amount_not_positive' THEN 'Not above zero: ' || error_field
        WHEN 'bad_date' THEN 'Not a real year-month-day: ' || error_field
        ELSE 'Valid' END AS message
FROM checked
