-- The credits that count, with their phase-weighted value in ten-thousandths.
SELECT *, milli * tenths AS units FROM $label_rows WHERE milli <> 0 AND player_id IS NOT NULL
