-- uses: cleaned
SELECT vendor_name, count(*) AS estimated_awards, (SELECT count(vendor_name) FROM cleaned) AS total_awards
FROM cleaned
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name
HAVING 200 * count(*) >= (SELECT count(vendor_name) FROM cleaned)
