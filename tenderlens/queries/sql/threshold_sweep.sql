-- uses: scored
SELECT spike::DECIMAL(4, 2) AS spike_factor, min_agencies, (percent * 0.01)::DECIMAL(4, 2) AS inflation_factor,
    count(cents) AS flagged_count, coalesce(sum(cents), 0) / 100 AS flagged_spend,
    count(DISTINCT vendor_name) AS flagged_vendors
FROM (
    SELECT *, unnest([125, 150, 200]) AS percent
    FROM (SELECT *, unnest([2, 3, 4]) AS min_agencies FROM (SELECT unnest([2, 3, 5]) AS spike))
)
LEFT JOIN scored
    ON (cents * window_count > spike * window_cents)::INT + (vendor_agency_count >= min_agencies)::INT
        + (100 * cents * vendor_count > percent * vendor_cents)::INT >= 2
GROUP BY ALL
