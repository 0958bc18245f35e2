-- uses: classified_pages
SELECT fetch_id, page_no, outcome, len(results)::INT AS result_count,
    CASE WHEN outcome != 'ok' THEN NULL
        WHEN json_type(page, '$.page_metadata.total') IN ('BIGINT', 'UBIGINT')
            THEN least(greatest((page ->> '$.page_metadata.total')::HUGEINT, -2147483648), 2147483647)::INT
        ELSE 1 END AS total_pages,
    if(page_no < total_pages, page_no + 1, 1) AS next_page
FROM classified_pages
