-- uses: feed_request_filter
SELECT row_number() OVER (
        ORDER BY award_amount DESC NULLS LAST, award_id, recipient_name, awarding_agency, award_date,
            contract_award_type, naics_code
    ) AS result_rank,
    (result_rank + 99) // 100 AS page_no, *
FROM feed_request_filter
