SELECT DISTINCT
    * EXCLUDE (player1_team_id, neutraldescription, logged_at, received_at),
    received_at > logged_at + INTERVAL 60 SECONDS AS is_late
FROM plays
