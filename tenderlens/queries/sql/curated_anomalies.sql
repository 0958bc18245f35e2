-- uses: score_awards
SELECT * FROM score_awards WHERE anomaly_score >= 2
