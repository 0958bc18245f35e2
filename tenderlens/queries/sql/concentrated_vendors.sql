-- uses: scored
SELECT vendor_name, count(DISTINCT agency_name) AS agency_count, count(*) AS total_contracts,
    sum(cents) / 100 AS total_awards, avg(cents) / 100 AS avg_award
FROM scored
WHERE anomaly_score > 0
GROUP BY ALL
HAVING agency_count >= 3
ORDER BY sum(cents) DESC, vendor_name
