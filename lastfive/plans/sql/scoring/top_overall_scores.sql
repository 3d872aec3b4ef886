SELECT * FROM $clutch_leaderboard
