-- uses: scored
SELECT agency_name, award_month,
    (row_number() OVER (PARTITION BY agency_name, award_month ORDER BY place))::INT AS review_rank,
    contract_id, vendor_name, award_date, award_amount, anomaly_score
FROM (
    SELECT DISTINCT ON (agency_name, award_month, contract_id) *
    FROM (
        SELECT *, date_trunc('month', award_date)::DATE AS award_month,
            row_number() OVER (ORDER BY anomaly_score DESC, cents DESC, contract_id, vendor_name, award_date) AS place
        FROM scored
        WHERE anomaly_score >= 2 AND award_date IS NOT NULL
    )
    ORDER BY place
)
QUALIFY review_rank <= 5
