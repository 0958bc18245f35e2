-- uses: scored
SELECT contract_id, agency_name, vendor_name, award_amount, agency_90day_avg,
    ((200 * cents * window_count + window_cents) // (2 * window_cents)) / 100 AS spike_ratio, award_date, anomaly_score
FROM scored
WHERE flag_award_spike = 1
ORDER BY spike_ratio DESC, contract_id, agency_name, vendor_name, cents, agency_90day_avg, award_date, anomaly_score
LIMIT 20
