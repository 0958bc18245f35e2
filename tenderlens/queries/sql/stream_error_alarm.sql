SELECT function_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    sum(metric_value)::BIGINT AS errors, errors > 5 AS breached
FROM metric_points
WHERE metric_name = 'Errors' AND function_name IS NOT NULL AND metric_value IS NOT NULL
GROUP BY function_name, window_start
