-- uses: typed
SELECT *, date_trunc('week', award_date)::DATE AS week_start FROM typed WHERE contract_id IS NOT NULL AND cents > 0
