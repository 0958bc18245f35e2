-- uses: warehouse_load
SELECT agency_name, count(*) AS total_contracts, count(*) FILTER (anomaly_score >= 2) AS flagged_contracts,
    sum(award_amount) AS total_spend, coalesce(sum(award_amount) FILTER (anomaly_score >= 2), 0) AS flagged_spend,
    ((20000 * flagged_contracts + total_contracts) // (2 * total_contracts)) / 100 AS anomaly_rate_pct,
    total_spend::DOUBLE / total_contracts AS avg_award_amount, max(award_amount) AS max_award_amount
FROM warehouse_load
GROUP BY agency_name
ORDER BY flagged_spend DESC, agency_name
