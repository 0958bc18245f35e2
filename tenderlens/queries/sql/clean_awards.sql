-- uses: cast_columns
SELECT * FROM cast_columns WHERE contract_id IS NOT NULL AND award_amount > 0
