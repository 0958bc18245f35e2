SELECT award_id, recipient_name, award_amount, awarding_agency, award_date, contract_award_type, naics_code
FROM award_listings
WHERE action_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' AND award_type_code IN ('A', 'B', 'C', 'D')
