-- uses: curated_anomalies
SELECT * FROM curated_anomalies
