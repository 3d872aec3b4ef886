SELECT
    game_id, eventnum, seconds_remaining, step_seconds, margin_before, margin_after, points, side,
    is_clutch
FROM $timeline_rows
