-- uses: typed
SELECT object_key, contract_id, agency_name, vendor_name, award_amount, award_date, contract_type, naics_code,
    ingestion_timestamp, source
FROM typed
