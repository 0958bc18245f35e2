-- The newest sending of each contract.
-- uses: cleaned
SELECT *, count(*) OVER (PARTITION BY contract_id, agency_name) AS times_seen
FROM cleaned
WHERE contract_id != ''
QUALIFY row_number() OVER (
    PARTITION BY contract_id, agency_name ORDER BY ingestion_timestamp DESC NULLS LAST, object_key DESC
) = 1
