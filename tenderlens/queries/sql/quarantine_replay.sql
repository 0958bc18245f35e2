-- uses: checked
WITH mended AS (
    SELECT *, if(payload IS NOT NULL AND coalesce(award_date, '') = '', received_at::DATE, NULL) AS fallback_date,
        [field FOR field IN required IF field != 'award_date' AND coalesce(payload ->> field, '') = ''][1] AS lacking,
        CASE WHEN payload IS NULL THEN 'undecodable'
            WHEN lacking IS NOT NULL THEN if(json_exists(payload, lacking), 'empty_field', 'missing_field')
            ELSE coalesce(amount_fault, if(fallback_date IS NULL, date_fault, NULL)) END AS new_code
    FROM checked
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY received_at::DATE, shard, sequence_number, new_code IS NULL
        ORDER BY error_code IS NULL DESC, received_at DESC, batch_id DESC, record_index DESC
    ) AS place
    FROM mended
)
SELECT batch_id, record_index, ranked.error_code AS old_error_code, fallback_date, new_code AS error_code,
    CASE WHEN new_code LIKE '%field' THEN lacking WHEN new_code = amount_fault THEN 'award_amount'
        WHEN new_code = 'bad_date' THEN 'award_date' END AS error_field,
    CASE WHEN new_code IS NOT NULL THEN 'rejected' WHEN place = 1 THEN 'landed' ELSE 'duplicate' END AS outcome
FROM ranked
WHERE ranked.error_code IS NOT NULL
