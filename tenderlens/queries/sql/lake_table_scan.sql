-- uses: scored
SELECT agency_name, count(*) AS total_contracts, count(*) FILTER (anomaly_score >= 2) AS flagged_contracts,
    sum(cents) / 100 AS total_spend, min(award_date) AS first_award_date, max(award_date) AS last_award_date
FROM scored
WHERE award_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY ALL
