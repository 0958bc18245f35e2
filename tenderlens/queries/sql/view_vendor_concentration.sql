-- uses: warehouse_load
SELECT vendor_name, count(DISTINCT agency_name) AS agency_count, count(*) AS total_contracts,
    sum(award_amount) AS total_awards, total_awards::DOUBLE / total_contracts AS avg_award,
    max(anomaly_score) AS max_anomaly_score
FROM warehouse_load
WHERE anomaly_score > 0
GROUP BY vendor_name
HAVING agency_count >= 3
ORDER BY total_awards DESC, vendor_name
