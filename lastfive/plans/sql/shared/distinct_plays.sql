-- Every play once.
SELECT DISTINCT * FROM $play_columns
