-- uses: checked
SELECT *, '1.0' AS pipeline_version, 'passed' AS validation_status,
    strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') AS processing_timestamp
FROM checked
WHERE error_code IS NULL
