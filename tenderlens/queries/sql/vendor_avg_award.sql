-- uses: scored
SELECT vendor_name, count(*) AS award_count, avg(amount) AS vendor_avg_award,
    sum(flag_modification_inflation)::BIGINT AS inflated_count,
    sum(cents * flag_modification_inflation) / 100 AS inflated_spend
FROM scored
GROUP BY ALL
