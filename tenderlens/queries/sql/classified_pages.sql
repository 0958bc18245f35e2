SELECT *,
    CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 399 THEN 'failed'
        WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(page, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
        WHEN json_array_length(page, '$.results') = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    if(outcome = 'ok', json_extract(page, '$.results[*]'), []) AS results
FROM (SELECT *, if(json_valid(body), body, NULL) AS page FROM feed_pages)
