-- uses: accepted
SELECT contract_id, agency_name, sequence_number, vendor_name, award_amount, try_cast(award_date AS DATE) AS award_date,
    contract_type, naics_code
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY contract_id, agency_name
    ORDER BY length(sequence_number) DESC, sequence_number DESC, received_at DESC, batch_id DESC, record_index DESC
) = 1
