SELECT game_id, eventnum, filled_margin AS scoremargin
FROM $late_rows
WHERE filled_margin BETWEEN -6 AND 6
