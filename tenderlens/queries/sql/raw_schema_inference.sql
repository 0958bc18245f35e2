-- uses: partitioned_objects
SELECT key AS column_name,
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL)
            FILTER (kind IS NOT NULL) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string' END AS data_type,
    count(*) AS present_count, count(*) - count(kind) AS null_count,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM (
    SELECT modified_at, field.key, field.value, nullif(field.type, 'NULL') AS kind
    FROM partitioned_objects, LATERAL json_each(record) AS field
    QUALIFY row_number() OVER (PARTITION BY object_key, field.key ORDER BY field.id DESC) = 1
)
GROUP BY key
