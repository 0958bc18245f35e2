-- uses: scored, scored_literally
SELECT agency_name,
    count(*) AS documented_rows,
    count(*) FILTER (anomaly_score >= 2) AS documented_flagged,
    sum(if(anomaly_score >= 2, cents, 0)) / 100 AS documented_flagged_spend,
    sum(copies)::BIGINT AS literal_rows,
    sum(flagged_copies)::BIGINT AS literal_flagged,
    sum(cents * flagged_copies) / 100 AS literal_flagged_spend,
    count(*) FILTER (anomaly_score >= 2 AND flagged_copies = 0) AS only_documented,
    count(*) FILTER (anomaly_score < 2 AND flagged_copies > 0) AS only_literal
FROM scored
JOIN (
    SELECT object_key, count(*) AS copies, count(*) FILTER (anomaly_score >= 2) AS flagged_copies
    FROM scored_literally
    GROUP BY ALL
) USING (object_key)
GROUP BY ALL
