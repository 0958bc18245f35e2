-- uses: accepted
SELECT batch_id, received_at, coalesce(len(records), 0) AS record_count, coalesce(successes, 0) AS success_count,
    record_count - success_count AS error_count
FROM stream_batches
LEFT JOIN (SELECT batch_id, count(*) AS successes FROM accepted GROUP BY ALL) USING (batch_id)
