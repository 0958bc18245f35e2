-- uses: validate_and_route
SELECT received_at::DATE AS processing_day, error_code, error_field, count(*) AS reject_count,
    count(DISTINCT batch_id) AS batch_count
FROM validate_and_route
JOIN stream_batches USING (batch_id)
WHERE NOT is_valid
GROUP BY ALL
