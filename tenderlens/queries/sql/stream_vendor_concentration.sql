-- uses: accepted
SELECT vendor_name, week_start, count(*) AS vendor_agency_count,
    list(first_received ORDER BY first_received)[3] AS reached_at
FROM (
    SELECT vendor_name, date_trunc('week', try_cast(award_date AS DATE))::DATE AS week_start, agency_name,
        min(received_at) AS first_received
    FROM accepted
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 3
