-- uses: scored
SELECT award_date, count(*) AS row_count, sum(cents) / 100 AS total_spend
FROM scored
WHERE anomaly_score >= 2
GROUP BY ALL
