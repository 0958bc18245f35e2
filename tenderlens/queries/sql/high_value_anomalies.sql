-- uses: curated_anomalies
SELECT * EXCLUDE (naics_code, agency_90day_avg, vendor_agency_count, ingestion_timestamp)
FROM curated_anomalies
WHERE award_amount > 1000000
ORDER BY award_amount DESC, contract_id, agency_name, vendor_name, award_date, contract_type
LIMIT 25
