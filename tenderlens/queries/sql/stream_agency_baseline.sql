-- uses: scored
SELECT agency_name, award_date, count(*) AS award_count, sum(amount) AS day_spend,
    min(agency_90day_avg) AS agency_90day_avg
FROM scored
WHERE award_date IS NOT NULL
GROUP BY ALL
