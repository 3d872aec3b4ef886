SELECT
    season,
    player_id,
    position_group,
    units / 10000 AS season_score,
    count(*) OVER peers AS peer_count,
    cume_dist() OVER (peers ORDER BY units) AS share_at_or_below,
    median(units) OVER peers / 10000 AS peer_median
FROM $season_total_rows
JOIN (
    SELECT
        player_id,
        upper(trim(court_position, ' ')[1]) AS initial,
        if(initial IN ('G', 'F', 'C'), initial, 'Unknown') AS position_group
    FROM players
) USING (player_id)
WINDOW peers AS (PARTITION BY season, position_group)
