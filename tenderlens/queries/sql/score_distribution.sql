-- uses: scored
SELECT anomaly_score, flag_award_spike, flag_vendor_concentration, flag_modification_inflation,
    count(*) AS award_count, sum(cents) / 100 AS total_spend, count(*) / (SELECT count(*) FROM scored) AS award_share
FROM scored
GROUP BY 1, 2, 3, 4
ORDER BY ALL
