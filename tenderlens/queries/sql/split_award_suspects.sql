-- uses: current_sendings
SELECT agency_name, vendor_name, week_start, count(*) AS contract_count, sum(cents) / 100 AS total_amount
FROM current_sendings
WHERE agency_name IS NOT NULL AND vendor_name IS NOT NULL AND award_date IS NOT NULL AND amount < 250000
GROUP BY ALL
HAVING sum(amount) >= 250000
