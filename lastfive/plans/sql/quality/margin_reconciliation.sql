WITH stretches AS (
    SELECT
        game_id,
        next_marked AS eventnum,
        max(margin) AS recorded_margin,
        sum(side_sign * points)::BIGINT AS net_points
    FROM (
        SELECT
            *,
            min(if(margin IS NULL, NULL, eventnum))
                OVER (PARTITION BY game_id ORDER BY eventnum DESC) AS next_marked
        FROM $timeline_rows
        WHERE season IS NOT NULL
    )
    WHERE next_marked IS NOT NULL
    GROUP BY game_id, next_marked
)
SELECT
    game_id,
    eventnum,
    recorded_margin,
    lag(recorded_margin, 1, 0) OVER (PARTITION BY game_id ORDER BY eventnum) + net_points
        AS expected_margin,
    recorded_margin - expected_margin AS gap
FROM stretches
QUALIFY gap <> 0
