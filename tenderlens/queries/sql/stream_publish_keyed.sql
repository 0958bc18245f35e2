-- uses: publish_feed_awards
SELECT partition_key, count(*) AS message_count, 1::BIGINT AS shard_count
FROM publish_feed_awards
GROUP BY partition_key
