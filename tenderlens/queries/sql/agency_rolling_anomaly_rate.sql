-- uses: agency_daily_anomaly_rate
SELECT agency_name, award_date, total_contracts, flagged_contracts,
    (sum(total_contracts) OVER recent)::BIGINT AS rolling_contracts,
    (sum(flagged_contracts) OVER recent)::BIGINT AS rolling_flagged,
    ((20000 * rolling_flagged + rolling_contracts) // (2 * rolling_contracts)) / 100 AS rolling_rate_pct
FROM agency_daily_anomaly_rate
WHERE award_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY agency_name ORDER BY award_date - DATE '1970-01-01' RANGE BETWEEN 30 PRECEDING AND CURRENT ROW
)
