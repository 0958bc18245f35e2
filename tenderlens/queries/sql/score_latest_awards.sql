-- uses: current_sendings as scoring_input, score_awards
SELECT * FROM score_awards
