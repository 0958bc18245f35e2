SELECT ts::DATE AS metric_day, if(run_state = 'SUCCEEDED', 'PipelineSuccess', 'PipelineFailure') AS metric_name,
    count(*) AS metric_value, 'Count' AS unit
FROM (
    SELECT * FROM run_events
    WHERE run_state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, run_state = 'SUCCEEDED') = 1
)
GROUP BY ALL
