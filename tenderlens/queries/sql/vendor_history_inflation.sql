-- uses: cleaned
SELECT object_key, contract_id, vendor_name, award_date, award_amount,
    count(counted) OVER earlier AS prior_count,
    avg(counted) OVER earlier / 100 AS prior_avg_award,
    if(2 * cents * count(counted) OVER earlier > 3 * sum(counted) OVER earlier, 1, 0) AS flag_history_inflation
FROM (SELECT *, if(vendor_name IS NULL OR award_date IS NULL, NULL, cents) AS counted FROM cleaned)
WINDOW earlier AS (
    PARTITION BY vendor_name, award_date IS NULL ORDER BY award_date - DATE '1970-01-01'
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
