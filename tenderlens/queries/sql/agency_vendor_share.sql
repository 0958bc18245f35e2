-- uses: cleaned
SELECT agency_name, count(*) AS vendor_count, sum(spend) / 100 AS total_spend,
    arg_min(vendor_name, place) AS top_vendor, max(spend / budget) AS top_share,
    sum((spend / budget) ** 2) AS concentration_index, min(place) FILTER (2 * so_far >= budget) AS vendors_for_half
FROM (
    SELECT *, row_number() OVER largest_first AS place, sum(spend) OVER largest_first AS so_far,
        sum(spend) OVER (PARTITION BY agency_name) AS budget
    FROM (SELECT agency_name, vendor_name, sum(cents) AS spend FROM cleaned WHERE vendor_name IS NOT NULL GROUP BY ALL)
    WINDOW largest_first AS (PARTITION BY agency_name ORDER BY spend DESC, vendor_name)
)
GROUP BY ALL
