-- uses: partitioned_objects
SELECT partition_path, coalesce(objects, 0) AS file_count, last_modified, objects IS NULL AS deprecated,
    CASE WHEN listed.partition_path IS NULL THEN 'added'
        WHEN objects IS NULL THEN if(listed.deprecated, 'unchanged', 'deprecated')
        ELSE if(listed.deprecated, 'restored', 'unchanged') END AS change
FROM (
    SELECT regexp_replace(object_key, '/[^/]+$', '') AS partition_path, count(*) AS objects,
        max(modified_at) AS last_modified
    FROM partitioned_objects
    GROUP BY ALL
)
FULL JOIN catalog_partitions AS listed USING (partition_path)
