-- Each registered player's credits per listed game, in ten-thousandths.
SELECT game_id, player_id, season, game_date, count(*) AS credit_count, sum(units)::BIGINT AS units
FROM $listed_credit_rows
GROUP BY ALL
