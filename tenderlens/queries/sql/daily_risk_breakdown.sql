-- uses: scored
SELECT award_date, count(*) AS total_records,
    count(*) FILTER (anomaly_score = 0) AS clean_records, count(*) FILTER (anomaly_score = 1) AS low_risk,
    count(*) FILTER (anomaly_score = 2) AS medium_risk, count(*) FILTER (anomaly_score = 3) AS high_risk,
    sum(cents) / 100 AS total_spend
FROM scored
GROUP BY ALL
ORDER BY award_date DESC NULLS LAST
