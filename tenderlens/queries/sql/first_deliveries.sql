-- The earliest valid delivery of each message, with its amount in cents and its date.
-- uses: accepted
SELECT shard, sequence_number, received_at, contract_id, agency_name, vendor_name,
    (try_cast(trim(payload ->> 'award_amount') AS DECIMAL(18, 2))::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
    try_cast(award_date AS DATE) AS award_date
FROM accepted
QUALIFY row_number() OVER (PARTITION BY shard, sequence_number ORDER BY received_at, batch_id, record_index) = 1
