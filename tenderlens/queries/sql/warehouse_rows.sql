-- Scored awards in the warehouse's types, with the first column that is too long for it.
-- uses: scored
SELECT contract_id, agency_name, vendor_name, amount AS award_amount, award_date, contract_type, naics_code,
    anomaly_score, flag_award_spike, flag_vendor_concentration, flag_modification_inflation,
    (((2 * window_cents + window_count) // (2 * window_count))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
        AS agency_90day_avg,
    vendor_agency_count::INT AS vendor_agency_count, ingestion_timestamp,
    CASE WHEN length(contract_id) > 50 THEN 'contract_id' WHEN length(agency_name) > 255 THEN 'agency_name'
        WHEN length(vendor_name) > 255 THEN 'vendor_name' WHEN length(contract_type) > 100 THEN 'contract_type'
        WHEN length(naics_code) > 20 THEN 'naics_code' END AS too_long
FROM scored
