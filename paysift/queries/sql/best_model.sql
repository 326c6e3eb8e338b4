-- uses: model_leaderboard
SELECT model_name, f1, precision, recall FROM model_leaderboard WHERE is_best
