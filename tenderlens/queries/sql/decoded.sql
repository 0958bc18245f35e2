-- Every delivered message with its payload, if that is a JSON object, and the payload's award fields.
-- uses: stream_source
SELECT *,
    payload ->> 'contract_id' AS contract_id, payload ->> 'vendor_name' AS vendor_name,
    CASE WHEN regexp_full_match(payload ->> 'award_amount', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(payload ->> 'award_amount') AS DOUBLE) END AS award_amount,
    payload ->> 'agency_name' AS agency_name, payload ->> 'award_date' AS award_date,
    payload ->> 'contract_type' AS contract_type, payload ->> 'naics_code' AS naics_code,
    payload ->> 'ingestion_timestamp' AS ingestion_timestamp, payload ->> 'source' AS source
FROM (
    SELECT *,
        if(shard IS NOT NULL AND sequence_number IS NOT NULL AND json_valid(text) AND regexp_matches(text, '^\s*\{'),
            text, NULL) AS payload
    FROM (SELECT *, try(decode(from_base64(regexp_replace(data, '\s', '', 'g')))) AS text FROM stream_source)
)
