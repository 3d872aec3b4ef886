WITH timeline AS (
    SELECT * FROM $timeline_rows
), scores AS (
    SELECT
        game_id,
        eventnum,
        player1_id AS player_id,
        seconds_remaining,
        points,
        side_sign * margin_before AS lead_before,
        side_sign * margin_after AS lead_after,
        CASE
            WHEN lead_before < 0 AND lead_after = 0 THEN 'tying'
            WHEN lead_before <= 0 AND lead_after > 0 THEN 'go_ahead'
        END AS kind,
        side_sign
    FROM timeline
    WHERE is_clutch AND points > 0 AND side IS NOT NULL AND kind IS NOT NULL
)
SELECT
    * EXCLUDE (side_sign),
    kind = 'go_ahead' AND NOT EXISTS (
        SELECT 1 FROM scores AS later
        WHERE later.game_id = own.game_id AND later.eventnum > own.eventnum
            AND later.kind = 'go_ahead'
    ) AND NOT EXISTS (
        SELECT 1 FROM timeline AS later
        WHERE later.game_id = own.game_id AND later.eventnum > own.eventnum
            AND own.side_sign * later.margin_after <= 0
    ) AS is_winner
FROM scores AS own
