-- Without the shard and the batch, whose values are the stream's own choice.
-- uses: publish_feed_awards
SELECT fetch_id, result_index, partition_key, contract_id, ingestion_timestamp,
    (vendor_name != '' AND agency_name != '' AND regexp_full_match(award_date, '\d{4}-\d\d?-\d\d?')
        AND try_cast(award_date AS DATE) >= DATE '0001-01-01') IS TRUE AS is_valid
FROM publish_feed_awards
WHERE ingestion_timestamp[:10] NOT BETWEEN '2026-05-01' AND '2026-05-15'
