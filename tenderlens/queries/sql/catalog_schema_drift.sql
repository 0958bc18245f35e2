-- uses: raw_schema_inference
SELECT column_name, listed.data_type AS old_type, coalesce(found.data_type, listed.data_type) AS new_type,
    found.column_name IS NULL AS deprecated,
    CASE WHEN listed.column_name IS NULL THEN 'added'
        WHEN found.column_name IS NULL THEN if(listed.deprecated, 'unchanged', 'deprecated')
        WHEN listed.deprecated THEN 'restored'
        WHEN listed.data_type IS DISTINCT FROM found.data_type THEN 'type_changed'
        ELSE 'unchanged' END AS change
FROM raw_schema_inference AS found
FULL JOIN catalog_columns AS listed USING (column_name)
