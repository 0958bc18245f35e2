-- uses: scored
SELECT unnest(['rows_read', 'rows_cleaned', 'rows_scored', 'rows_anomalous']) AS stage,
    unnest([
        (SELECT count(*) FROM raw_awards), (SELECT count(*) FROM cleaned),
        count(*), count(*) FILTER (anomaly_score >= 2)
    ]) AS row_count
FROM scored
