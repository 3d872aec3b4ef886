WITH once AS (
    SELECT *, count(*) AS copies FROM $parsed_plays GROUP BY ALL
), jumps AS (
    SELECT game_id, eventnum, true AS jumps_back
    FROM once
    WHERE period IS NOT NULL AND seconds_remaining >= 0
    WINDOW game AS (PARTITION BY game_id ORDER BY eventnum)
    QUALIFY period < lag(period) OVER game
        OR (period = lag(period) OVER game AND seconds_remaining > lag(seconds_remaining) OVER game)
)
SELECT
    game_id,
    count(*) AS play_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (seconds_remaining = -1) AS bad_clocks,
    count(scoremargin) - count(margin) AS bad_margins,
    count(*) - count(period) AS null_periods,
    count(*) FILTER (eventmsgtype IS NULL OR eventmsgactiontype IS NULL) AS null_codes,
    count(*) FILTER (season_type = 'Unknown') AS unknown_weeks,
    count(jumps_back) AS out_of_order,
    game_id IN (SELECT game_id FROM games) AS is_listed,
    count(*) FILTER (eventmsgtype = 13 AND period >= 4 AND margin <> 0) > 0 AS is_finished
FROM once LEFT JOIN jumps USING (game_id, eventnum)
GROUP BY game_id
