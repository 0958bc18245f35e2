-- uses: two_runs as raw_input, scored
SELECT layer, award_date, count(*) FILTER (run = 1) AS rows_before, count(*) FILTER (run = 2) AS rows_after,
    rows_after AS folder_rows, coalesce(sum(anomaly_score) FILTER (run = 2), 0)::BIGINT AS score_total,
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'deprecated' ELSE 'kept' END AS change
FROM (SELECT *, unnest(if(anomaly_score >= 2, ['processed', 'curated'], ['processed'])) AS layer FROM scored)
GROUP BY layer, award_date
