SELECT * FROM $play_columns
