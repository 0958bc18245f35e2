-- uses: normalize_awards
SELECT * FROM normalize_awards WHERE contract_id != '' AND award_amount > 0
