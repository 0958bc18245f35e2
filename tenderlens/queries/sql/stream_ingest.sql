-- uses: accepted
SELECT strftime(received_at, '%Y') AS year, strftime(received_at, '%m') AS month, strftime(received_at, '%d') AS day,
    shard, sequence_number, contract_id, vendor_name, award_amount, agency_name, award_date, contract_type, naics_code,
    ingestion_timestamp, source, pipeline_version, validation_status, processing_timestamp
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY received_at::DATE, shard, sequence_number ORDER BY received_at DESC, batch_id DESC, record_index DESC
) = 1
