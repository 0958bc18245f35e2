-- uses: two_runs as raw_input, score_awards
SELECT * FROM score_awards
