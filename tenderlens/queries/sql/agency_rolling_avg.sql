-- uses: scored
SELECT agency_name, award_date, count(*) AS award_count, min(window_count) AS window_count,
    min(agency_90day_avg) AS agency_90day_avg,
    sum(sum(cents)) OVER agency / sum(count(*)) OVER agency / 100 AS agency_alltime_avg
FROM scored
GROUP BY agency_name, award_date
WINDOW agency AS (PARTITION BY agency_name)
