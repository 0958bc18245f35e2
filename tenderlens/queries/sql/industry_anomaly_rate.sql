-- uses: scored
SELECT naics_code, count(*) AS total_contracts, count(*) FILTER (anomaly_score >= 2) AS anomalous_contracts,
    sum(cents) / 100 AS total_spend,
    ((20000 * anomalous_contracts + total_contracts) // (2 * total_contracts)) / 100 AS anomaly_rate_pct
FROM scored
WHERE naics_code IS NOT NULL
GROUP BY naics_code
ORDER BY anomaly_rate_pct DESC, naics_code
LIMIT 15
