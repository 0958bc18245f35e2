-- uses: current_sendings
SELECT contract_id, agency_name, object_key, vendor_name, award_amount, award_date, contract_type, naics_code,
    ingestion_timestamp, times_seen
FROM current_sendings
