SELECT
    game_id,
    min(eventnum) AS first_eventnum,
    max(eventnum) AS last_eventnum,
    side,
    sum(points)::BIGINT AS run_points,
    sum(if(is_clutch, points, 0))::BIGINT AS clutch_points,
    arg_min(margin_before, eventnum) AS start_margin
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY game_id ORDER BY eventnum)
            - row_number() OVER (PARTITION BY game_id, side ORDER BY eventnum) AS answers
    FROM $timeline_rows
    WHERE points > 0 AND side IS NOT NULL
)
GROUP BY game_id, side, answers
HAVING run_points >= 8
