-- uses: typed
SELECT field_name, count(*) FILTER (object_key IS NOT NULL AND text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) AS distinct_count,
    max(length(text))::INT AS max_length, count(*) FILTER (text != '' AND NOT readable) AS unreadable_count,
    count(*) FILTER (length(text) > most) AS too_long_count
FROM (
    SELECT raw.object_key, unnest([
        ('contract_id', raw.contract_id, true, 50),
        ('vendor_name', raw.vendor_name, true, 255),
        ('award_amount', raw.award_amount,
            regexp_full_match(raw.award_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), NULL),
        ('agency_name', raw.agency_name, true, 255),
        ('award_date', raw.award_date, typed.award_date IS NOT NULL, NULL),
        ('contract_type', raw.contract_type, true, 100),
        ('naics_code', raw.naics_code, true, 20),
        ('ingestion_timestamp', raw.ingestion_timestamp, typed.ingestion_timestamp IS NOT NULL, NULL),
        ('source', raw.source, true, NULL)
    ]::STRUCT(field_name VARCHAR, text VARCHAR, readable BOOLEAN, most INT)[], recursive := true)
    FROM (SELECT * FROM raw_awards UNION ALL BY NAME SELECT NULL AS object_key) AS raw
    LEFT JOIN typed USING (object_key)
)
GROUP BY ALL
