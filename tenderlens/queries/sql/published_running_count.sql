-- uses: publish_filter
SELECT fetch_id, producer_id, page_no, coalesce(published, 0) AS sent, len(results) - sent AS dropped,
    (sum(coalesce(published, 0)) OVER (PARTITION BY producer_id ORDER BY fetched_at, fetch_id))::BIGINT AS total_sent
FROM classified_pages
LEFT JOIN (SELECT fetch_id, count(*) AS published FROM publish_filter GROUP BY ALL) USING (fetch_id)
