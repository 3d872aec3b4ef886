-- All plays received up to each load. A game is scored apart in every load, under (year, id).
SELECT plays.* REPLACE ({'load_year': load_year, 'id': game_id} AS game_id)
FROM plays
JOIN (SELECT DISTINCT year(received_at)::INT AS load_year FROM plays) AS loads
    ON year(received_at) <= load_year
