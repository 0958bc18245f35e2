-- uses: scored
SELECT agency_name, award_date, count(*) AS total_contracts, count(*) FILTER (anomaly_score >= 2) AS flagged_contracts,
    ((20000 * flagged_contracts + total_contracts) // (2 * total_contracts)) / 100 AS anomaly_rate_pct,
    avg(cents) / 100 AS avg_award_amount
FROM scored
GROUP BY agency_name, award_date
ORDER BY ALL
