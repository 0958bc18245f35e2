-- uses: scored
SELECT agency_name, count(*) AS anomaly_count, sum(cents) / 100 AS total_flagged_spend,
    avg(cents) / 100 AS avg_flagged_amount, max(cents) / 100 AS max_flagged_amount
FROM scored
WHERE anomaly_score >= 2
GROUP BY ALL
ORDER BY sum(cents) DESC, agency_name
LIMIT 10
