-- Every element of the results of every good page, with its amount as a number.
-- uses: classified_pages
SELECT *,
    CASE WHEN regexp_full_match(award ->> 'Award Amount', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(award ->> 'Award Amount') AS DOUBLE) END AS amount
FROM (
    SELECT fetch_id, fetched_at, (generate_subscripts(results, 1) - 1)::INT AS result_index, unnest(results) AS award
    FROM classified_pages
)
