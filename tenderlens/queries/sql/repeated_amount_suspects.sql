-- uses: current_sendings
SELECT agency_name, vendor_name, amount AS award_amount, count(*) AS contract_count,
    min(award_date) AS first_award_date, max(award_date) AS last_award_date
FROM current_sendings
WHERE agency_name IS NOT NULL AND vendor_name IS NOT NULL AND award_date IS NOT NULL
GROUP BY agency_name, vendor_name, amount
HAVING count(*) > 1
