SELECT
    game_id,
    eventnum,
    coalesce(homedescription, '') AS homedescription,
    coalesce(visitordescription, '') AS visitordescription
FROM plays
