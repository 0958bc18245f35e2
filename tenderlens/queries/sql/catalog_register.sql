-- uses: partitioned_objects
SELECT year, month, day, shard, count(record) AS record_count FROM partitioned_objects GROUP BY ALL
