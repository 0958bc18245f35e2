-- uses: typed
SELECT landed_on, record_count, coalesce(len(latencies), 0) AS measured_count, on_time_count,
    latencies[(measured_count + 1) // 2] AS p50_micros, latencies[(99 * measured_count + 99) // 100] AS p99_micros,
    latencies[-1] AS max_micros
FROM (
    SELECT landed_on, count(*) AS record_count, count(*) FILTER (latency < 2000000) AS on_time_count,
        list(latency ORDER BY latency) FILTER (latency IS NOT NULL) AS latencies
    FROM (
        SELECT landed_on,
            CASE WHEN regexp_full_match(processing_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                    THEN epoch_us(try_cast(processing_timestamp AS TIMESTAMP))
                WHEN regexp_full_match(processing_timestamp,
                        '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                    THEN epoch_us(try_cast(processing_timestamp AS TIMESTAMPTZ))
            END - epoch_us(ingestion_timestamp) AS latency
        FROM typed
    )
    GROUP BY ALL
)
