SELECT landed_on, shard, if(DATE '2026-06-30' - landed_on >= 90, 'archive', 'hot') AS tier, count(*) AS row_count,
    min(object_key) AS first_key, max(object_key) AS last_key
FROM raw_awards
GROUP BY ALL
