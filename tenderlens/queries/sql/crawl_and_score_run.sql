-- uses: records_from_objects as raw_input, scored
SELECT metric_name, metric_value, 'Count' AS unit
FROM (
    SELECT (SELECT count(*) FROM raw_input) AS rows_read,
        (SELECT count(*) FROM raw_json_scan WHERE is_corrupt) AS files_corrupt,
        (SELECT count(*) FROM cleaned) AS rows_cleaned,
        count(*) AS rows_scored, count(*) FILTER (anomaly_score >= 2) AS rows_anomalous,
        count(*) FILTER (anomaly_score = 0) AS score_0, count(*) FILTER (anomaly_score = 1) AS score_1,
        count(*) FILTER (anomaly_score = 2) AS score_2, count(*) FILTER (anomaly_score = 3) AS score_3,
        1::BIGINT AS PipelineSuccess
    FROM scored
) UNPIVOT (metric_value FOR metric_name IN (COLUMNS(*)))
