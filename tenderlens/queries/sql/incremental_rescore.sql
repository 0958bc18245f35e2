-- uses: two_runs as raw_input, scored
SELECT object_key, later.contract_id, later.award_date, earlier.anomaly_score AS old_score,
    later.anomaly_score AS new_score,
    CASE WHEN new_score >= 2 AND coalesce(old_score, 0) < 2 THEN 'entered'
        WHEN old_score >= 2 AND new_score < 2 THEN 'left' ELSE 'none' END AS curated_change
FROM (SELECT * FROM scored WHERE run = 2) AS later
LEFT JOIN (SELECT * FROM scored WHERE run = 1) AS earlier USING (object_key)
WHERE earlier.run IS NULL
    OR earlier.flag_award_spike != later.flag_award_spike
    OR earlier.flag_vendor_concentration != later.flag_vendor_concentration
    OR earlier.flag_modification_inflation != later.flag_modification_inflation
