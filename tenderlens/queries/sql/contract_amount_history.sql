-- uses: cleaned
SELECT contract_id, agency_name, version_no::INT AS version_no, cents / 100 AS award_amount, count(*) AS sightings,
    min(ingestion_timestamp) AS valid_from, lead(min(ingestion_timestamp)) OVER versions AS valid_to,
    cents / first(cents) OVER versions AS growth_ratio, 2 * cents > 3 * first(cents) OVER versions AS is_inflated
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY contract_id, agency_name ORDER BY ingestion_timestamp, object_key)
        AS version_no
    FROM (
        SELECT *, (cents IS DISTINCT FROM lag(cents) OVER sendings)::INT AS starts
        FROM cleaned
        WHERE contract_id != '' AND ingestion_timestamp IS NOT NULL
        WINDOW sendings AS (PARTITION BY contract_id, agency_name ORDER BY ingestion_timestamp, object_key)
    )
)
GROUP BY contract_id, agency_name, version_no, cents
WINDOW versions AS (PARTITION BY contract_id, agency_name ORDER BY version_no)
