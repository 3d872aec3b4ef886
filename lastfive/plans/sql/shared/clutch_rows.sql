-- The labelled clutch plays.
SELECT * FROM $labelled_late_rows WHERE is_clutch
