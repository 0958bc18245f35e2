-- uses: scored
SELECT DISTINCT vendor_name, award_date,
    count(DISTINCT agency_name) OVER seven_days AS rolling_agency_count,
    vendor_agency_count AS week_agency_count,
    rolling_agency_count >= 3 AND week_agency_count < 3 AS missed_by_week
FROM scored
WHERE vendor_name IS NOT NULL AND award_date IS NOT NULL
WINDOW seven_days AS (
    PARTITION BY vendor_name ORDER BY award_date - DATE '1970-01-01' RANGE BETWEEN 6 PRECEDING AND CURRENT ROW
)
