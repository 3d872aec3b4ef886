SELECT
    game_id, eventnum, is_three, is_two, is_miss, is_free_throw, is_rebound, is_turnover,
    is_assist, is_steal, is_block, last_ten
FROM $flagged_plays
