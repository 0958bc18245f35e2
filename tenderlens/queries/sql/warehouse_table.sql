-- uses: warehouse_load
SELECT column_name, count(text) AS filled_count, max(length(text))::INT AS max_length, length_limit
FROM (
    SELECT unnest(['contract_id', 'agency_name', 'vendor_name', 'contract_type', 'naics_code']) AS column_name,
        unnest([contract_id, agency_name, vendor_name, contract_type, naics_code]) AS text,
        unnest([50, 255, 255, 100, 20]) AS length_limit
    FROM warehouse_load
)
GROUP BY ALL
