SELECT
    player_id,
    player_name,
    count(*) AS mentions,
    count(*) OVER (PARTITION BY player_id) AS spellings,
    count(*) OVER (PARTITION BY player_name) AS ids_with_name,
    row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, player_name) = 1
        AS is_preferred
FROM (
    SELECT
        unnest([player1_id, player2_id, player3_id]) AS player_id,
        unnest([player1_name, player2_name, player3_name]) AS player_name
    FROM $distinct_plays
)
WHERE player_id <> 0 AND player_name IS NOT NULL
GROUP BY player_id, player_name
