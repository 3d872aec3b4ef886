SELECT
    player_id,
    count(*) FILTER (is_clutch) AS clutch_shots,
    count(*) FILTER (is_clutch AND made) AS clutch_made,
    count(*) FILTER (NOT is_clutch) AS other_shots,
    count(*) FILTER (NOT is_clutch AND made) AS other_made,
    avg(worth) FILTER (is_clutch) AS clutch_efg,
    avg(worth) FILTER (NOT is_clutch) AS other_efg,
    clutch_efg - other_efg AS efg_lift
FROM (SELECT *, if(made, if(shot_value = 3, 1.5, 1), 0)::DOUBLE AS worth FROM $shot_details)
WHERE player_id <> 0
GROUP BY player_id
