-- uses: cleaned
SELECT award_id, awarding_agency, expected.award_amount,
    if(count(object_key) = 0, 'missing', 'amount_differs') AS gap, count(object_key) AS landed_rows
FROM (
    SELECT DISTINCT award_id, awarding_agency, award_amount
    FROM award_listings
    WHERE award_type_code IN ('A', 'B', 'C', 'D') AND award_id != '' AND award_amount > 0
) AS expected
LEFT JOIN cleaned ON contract_id = award_id AND agency_name IS NOT DISTINCT FROM awarding_agency
GROUP BY 1, 2, 3
HAVING count(*) FILTER (amount = expected.award_amount) = 0
