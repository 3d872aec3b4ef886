WITH slots AS (
    SELECT
        game_id,
        eventnum,
        unnest([1, 2, 3]) AS slot,
        unnest([player1_id, player2_id, player3_id]) AS id,
        unnest([player1_name, player2_name, player3_name]) AS name
    FROM $distinct_plays
), evidence AS (
    SELECT game_id, id, name, count(*) AS uses FROM slots WHERE name IS NOT NULL AND id <> 0
    GROUP BY ALL
), stakes AS (
    SELECT game_id, eventnum, credited_slot AS slot, sum(milli)::BIGINT AS milli
    FROM $label_rows(distinct_plays)
    GROUP BY ALL
), mended AS (
    SELECT
        game_id,
        eventnum,
        slot,
        if(id IS NULL, 'id', 'name') AS missing,
        coalesce(id, (
            SELECT if(count(*) = 1, min(e.id), NULL) FROM evidence AS e
            WHERE e.game_id = slots.game_id AND e.name = slots.name
        )) AS player_id,
        coalesce(name, (
            SELECT first(e.name ORDER BY e.uses DESC, e.name) FROM evidence AS e
            WHERE e.game_id = slots.game_id AND e.id = slots.id
        ), full_name) AS player_name
    FROM slots LEFT JOIN players ON players.player_id = id
    WHERE (id IS NULL AND name IS NOT NULL) OR (name IS NULL AND players.player_id IS NOT NULL)
)
SELECT
    mended.*,
    player_id IS NOT NULL AND player_name IS NOT NULL AS is_recovered,
    coalesce(milli, 0) / 1000 AS ewpa_at_stake
FROM mended LEFT JOIN stakes USING (game_id, eventnum, slot)
