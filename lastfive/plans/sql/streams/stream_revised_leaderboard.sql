SELECT * FROM $clutch_leaderboard(play_revisions_merge)
