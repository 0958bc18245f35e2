-- uses: feed_elements
SELECT fetch_id, result_index, json_type(award) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
    award ->> 'Award ID' AS contract_id, award ->> 'Recipient Name' AS vendor_name, amount AS award_amount,
    award ->> 'Awarding Agency' AS agency_name, award ->> 'Award Date' AS award_date,
    award ->> 'Contract Award Type' AS contract_type, award ->> 'NAICS Code' AS naics_code
FROM feed_elements
