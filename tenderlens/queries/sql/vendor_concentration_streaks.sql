-- uses: vendor_week_agency_count
SELECT vendor_name, first_week, max(week_start) AS last_week, count(*)::INT AS week_count,
    max(vendor_agency_count) AS peak_agency_count, sum(total_amount) AS total_amount
FROM (
    SELECT *, max(if(continues, NULL, week_start)) OVER (PARTITION BY vendor_name ORDER BY week_start) AS first_week
    FROM (
        SELECT *, lag(week_start) OVER (PARTITION BY vendor_name ORDER BY week_start) = week_start - 7 AS continues
        FROM vendor_week_agency_count
        WHERE week_start IS NOT NULL AND flag_vendor_concentration = 1
    )
)
GROUP BY ALL
