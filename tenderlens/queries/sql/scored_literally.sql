-- All-time agency means, and one copy of each award per week number of its vendor.
-- uses: cleaned
SELECT awards.*,
    coalesce(agencies, 0) AS vendor_agency_count,
    (coalesce(agencies, 0) >= 3)::INT AS flag_vendor_concentration,
    flag_award_spike + flag_vendor_concentration + flag_modification_inflation AS anomaly_score
FROM (
    SELECT *,
        sum(cents) OVER agency / count(*) OVER agency / 100 AS agency_90day_avg,
        (cents * count(*) OVER agency > 3 * sum(cents) OVER agency)::INT AS flag_award_spike,
        (2 * cents * count(*) OVER vendor > 3 * sum(cents) OVER vendor)::INT AS flag_modification_inflation
    FROM cleaned
    WINDOW agency AS (PARTITION BY agency_name), vendor AS (PARTITION BY vendor_name)
) AS awards
LEFT JOIN (
    SELECT vendor_name, count(DISTINCT agency_name) AS agencies
    FROM cleaned
    GROUP BY vendor_name, weekofyear(award_date)
) AS weeks USING (vendor_name)
