-- uses: cleaned
SELECT landed_on, count(*) AS award_count, count(*) FILTER (lag IS NULL) AS undated_count,
    count(*) FILTER (lag < 0) AS future_count, count(*) FILTER (lag BETWEEN 0 AND 30) AS recent_count,
    count(*) FILTER (lag > 30) AS late_count, sum(if(lag > 30, cents, 0)) / 100 AS late_spend,
    max(lag)::INT AS max_lag_days, count(DISTINCT award_date) AS dates_touched
FROM (SELECT *, landed_on - award_date AS lag FROM cleaned)
GROUP BY ALL
