-- uses: scored
SELECT contract_id, agency_name, vendor_name, award_amount, award_date, contract_type, naics_code, anomaly_score,
    flag_award_spike, flag_vendor_concentration, flag_modification_inflation, agency_90day_avg, vendor_agency_count,
    ingestion_timestamp
FROM scored
