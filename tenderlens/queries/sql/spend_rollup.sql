-- uses: scored
SELECT grouping(agency_name) = 1 AS all_agencies, grouping(award_month) = 1 AS all_months,
    grouping(contract_type) = 1 AS all_types, agency_name, award_month, contract_type,
    count(*) AS total_contracts, count(*) FILTER (anomaly_score >= 2) AS flagged_contracts,
    sum(cents) / 100 AS total_spend, sum(if(anomaly_score >= 2, cents, 0)) / 100 AS flagged_spend,
    count(DISTINCT vendor_name) AS vendor_count
FROM (SELECT *, date_trunc('month', award_date)::DATE AS award_month FROM scored)
GROUP BY CUBE (agency_name, award_month, contract_type)
HAVING count(*) > 0
