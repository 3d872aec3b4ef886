SELECT
    (row_number() OVER (
        ORDER BY adjusted_ewpa DESC, player_id, player_name NULLS LAST, season_type
    ))::INT AS place,
    *
FROM $clutch_scores
QUALIFY place <= 10
