SELECT game_id, eventnum, period, margin, filled_margin FROM $late_rows
