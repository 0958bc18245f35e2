-- uses: scored
SELECT object_key, flag_award_spike, flag_vendor_concentration, flag_modification_inflation, anomaly_score FROM scored
