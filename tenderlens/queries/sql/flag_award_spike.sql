-- uses: scored
SELECT object_key, agency_name, award_date, award_amount, agency_90day_avg, flag_award_spike FROM scored
