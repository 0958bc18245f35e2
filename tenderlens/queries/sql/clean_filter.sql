-- uses: typed, cleaned
SELECT object_key, object_key IN (SELECT object_key FROM cleaned) AS is_kept,
    CASE WHEN contract_id IS NULL THEN 'no_contract_id' WHEN cents IS NULL THEN 'amount_unreadable'
        WHEN cents <= 0 THEN 'amount_not_positive' END AS drop_reason
FROM typed
