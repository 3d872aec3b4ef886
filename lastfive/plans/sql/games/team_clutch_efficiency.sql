SELECT
    season,
    club AS team_id,
    is_clutch,
    count(*) FILTER (attacking) AS possessions_for,
    count(*) FILTER (NOT attacking) AS possessions_against,
    sum(if(attacking, points, 0))::BIGINT AS points_for,
    sum(if(attacking, 0, points))::BIGINT AS points_against,
    100 * points_for / nullif(possessions_for, 0) AS offence_rating,
    100 * points_against / nullif(possessions_against, 0) AS defence_rating
FROM (
    SELECT
        season,
        is_clutch,
        points,
        unnest([team_id, if(team_id = home_team_id, visitor_team_id, home_team_id)]) AS club,
        unnest([true, false]) AS attacking
    FROM $possessions JOIN games USING (game_id)
    WHERE team_id IN (home_team_id, visitor_team_id)
)
GROUP BY season, club, is_clutch
