-- uses: cleaned
SELECT vendor_name, week_start, count(*) AS award_count, sum(cents) / 100 AS total_amount,
    count(DISTINCT agency_name) AS vendor_agency_count, (vendor_agency_count >= 3)::INT AS flag_vendor_concentration
FROM cleaned
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name, week_start
