-- The weighted labels of clutch plays.
SELECT * FROM $late_label_rows WHERE is_clutch
