-- uses: partitioned_objects
SELECT object_key, year, month, day, shard, record IS NULL AS is_corrupt,
    record ->> 'contract_id' AS contract_id, record ->> 'vendor_name' AS vendor_name,
    CASE WHEN regexp_full_match(record ->> 'award_amount', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(record ->> 'award_amount') AS DOUBLE) END AS award_amount,
    record ->> 'agency_name' AS agency_name, record ->> 'award_date' AS award_date,
    record ->> 'contract_type' AS contract_type, record ->> 'naics_code' AS naics_code,
    record ->> 'ingestion_timestamp' AS ingestion_timestamp, record ->> 'source' AS source,
    record ->> 'pipeline_version' AS pipeline_version, record ->> 'validation_status' AS validation_status,
    record ->> 'processing_timestamp' AS processing_timestamp
FROM partitioned_objects
