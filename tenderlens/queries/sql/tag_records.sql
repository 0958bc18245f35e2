-- uses: accepted
SELECT batch_id, record_index, contract_id, vendor_name, award_amount, agency_name, award_date, contract_type,
    naics_code, ingestion_timestamp, source, pipeline_version, validation_status, processing_timestamp
FROM accepted
