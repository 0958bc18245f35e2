-- uses: checked
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS message_count, count(error_code) AS errors, errors > 5 AS breached
FROM checked
GROUP BY window_start
