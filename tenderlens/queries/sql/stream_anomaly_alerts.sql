-- uses: first_deliveries, cleaned
SELECT shard, sequence_number, received_at, contract_id, agency_name, vendor_name,
    cents / 100 AS award_amount, award_date,
    (cents * (quarter.awards + 1) > 3 * (quarter.total + cents))::INT AS flag_award_spike,
    (other_agencies + 1 >= 3)::INT AS flag_vendor_concentration,
    (2 * cents * (vendor.awards + 1) > 3 * (vendor.total + cents))::INT AS flag_modification_inflation,
    flag_award_spike + flag_vendor_concentration + flag_modification_inflation AS anomaly_score
FROM (
    SELECT *,
        (
            SELECT {'awards': count(*), 'total': coalesce(sum(past.cents), 0)} FROM cleaned AS past
            WHERE past.agency_name = incoming.agency_name
                AND past.award_date BETWEEN incoming.award_date - 90 AND incoming.award_date
        ) AS quarter,
        (
            SELECT count(DISTINCT past.agency_name) FROM cleaned AS past
            WHERE past.vendor_name = incoming.vendor_name AND past.agency_name != incoming.agency_name
                AND past.week_start = date_trunc('week', incoming.award_date)::DATE
        ) AS other_agencies,
        (
            SELECT {'awards': count(*), 'total': coalesce(sum(past.cents), 0)} FROM cleaned AS past
            WHERE past.vendor_name = incoming.vendor_name
        ) AS vendor
    FROM first_deliveries AS incoming
    WHERE cents > 0
)
WHERE anomaly_score >= 2
