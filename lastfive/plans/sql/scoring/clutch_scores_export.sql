SELECT * FROM $clutch_scores
