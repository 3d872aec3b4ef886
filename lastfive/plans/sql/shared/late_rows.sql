-- The flagged plays of period 4 and up, with the carried margin.
SELECT
    *,
    last_value(margin IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY eventnum) AS filled_margin
FROM $flagged_plays
WHERE period >= 4
