SELECT batch_id, received_at, record_index, string_split(record.event_id, ':')[1] AS shard,
    record.kinesis.partition_key, record.kinesis.sequence_number, record.kinesis.data
FROM (
    SELECT batch_id, received_at, (generate_subscripts(records, 1) - 1)::INT AS record_index, unnest(records) AS record
    FROM stream_batches
)
