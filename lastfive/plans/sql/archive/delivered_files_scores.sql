SELECT * FROM $clutch_scores(delivered_plays)
