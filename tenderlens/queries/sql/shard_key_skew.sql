-- uses: stream_source
SELECT shard, partition_key, count(*) AS message_count, coalesce(sum(length(data)), 0)::BIGINT AS data_chars,
    count(*) / sum(count(*)) OVER (PARTITION BY shard) AS shard_share,
    (rank() OVER (PARTITION BY shard ORDER BY count(*) DESC))::INT AS key_rank
FROM stream_source
WHERE shard IS NOT NULL
GROUP BY shard, partition_key
