-- uses: stream_source
SELECT shard, sum(deliveries)::BIGINT AS delivery_count, count(*) AS message_count,
    first(sequence_number ORDER BY length(sequence_number) DESC, sequence_number DESC) AS last_sequence_number,
    max(shard_last) AS last_received_at,
    count(*) FILTER (first_received > shard_last - INTERVAL 24 HOUR) AS replayable_count
FROM (
    SELECT shard, sequence_number, count(*) AS deliveries, min(received_at) AS first_received,
        max(max(received_at)) OVER (PARTITION BY shard) AS shard_last
    FROM stream_source
    WHERE shard IS NOT NULL AND sequence_number IS NOT NULL
    GROUP BY shard, sequence_number
)
GROUP BY shard
