-- uses: stream_error_alarm
SELECT episodes.* EXCLUDE (run), if(following_period.errors IS NULL, 'INSUFFICIENT_DATA', 'OK') AS next_state
FROM (
    SELECT function_name, run, min(window_start) AS alarm_start, max(window_end) AS alarm_end,
        count(*)::INT AS period_count, sum(errors)::BIGINT AS total_errors, max(errors) AS peak_errors
    FROM (
        SELECT *,
            epoch(window_start) - 300 * row_number() OVER (PARTITION BY function_name ORDER BY window_start) AS run
        FROM stream_error_alarm
        WHERE breached
    )
    GROUP BY ALL
) AS episodes
LEFT JOIN stream_error_alarm AS following_period
    ON following_period.function_name = episodes.function_name AND following_period.window_start = alarm_end
