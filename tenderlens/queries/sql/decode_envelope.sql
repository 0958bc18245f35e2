-- uses: decoded
SELECT batch_id, record_index, shard, sequence_number, payload IS NOT NULL AS is_decodable, contract_id, vendor_name,
    award_amount, agency_name, award_date, contract_type, naics_code, ingestion_timestamp, source
FROM decoded
