-- uses: score_awards
SELECT * FROM score_awards
