SELECT
    * EXCLUDE (units),
    units / 10000 AS game_score,
    (rank() OVER (PARTITION BY game_id ORDER BY units DESC))::INT AS game_rank
FROM $game_total_rows
