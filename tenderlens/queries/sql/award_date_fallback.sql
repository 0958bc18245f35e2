-- uses: normalized
SELECT agency_name, date_source, count(*) AS award_count, sum(award_amount) AS total_amount
FROM normalized
WHERE contract_id != '' AND award_amount > 0
GROUP BY ALL
