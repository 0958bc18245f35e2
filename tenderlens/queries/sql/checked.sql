-- The verdict of each check on each message, and the first fault.
-- uses: decoded
SELECT *,
    required[list_position([coalesce(payload ->> field, '') = '' FOR field IN required], true)] AS unfilled,
    CASE WHEN json_exists(payload, unfilled) THEN 'empty_field' WHEN unfilled IS NOT NULL THEN 'missing_field' END
        AS field_fault,
    CASE WHEN award_amount IS NULL THEN 'amount_not_numeric' WHEN award_amount <= 0 THEN 'amount_not_positive' END
        AS amount_fault,
    if(regexp_full_match(award_date, '\d{4}-\d\d?-\d\d?') AND try_cast(award_date AS DATE) >= DATE '0001-01-01',
        NULL, 'bad_date') AS date_fault,
    if(payload IS NULL, 'undecodable', coalesce(field_fault, amount_fault, date_fault)) AS error_code
FROM (
    SELECT *, ['contract_id', 'vendor_name', 'award_amount', 'agency_name', 'award_date', 'ingestion_timestamp']
        AS required
    FROM decoded
)
