-- One row per label of each late play, with its weight, its earner and the phase's multiplier.
WITH weights (base_label, plain, last_ten_seconds, clutch_margin, credited_slot) AS (
    VALUES
        ('Assist', 12, 18, NULL, 2),
        ('STEAL', 21, 42, NULL, 2),
        ('BLOCK', 11, 22, NULL, 3),
        ('Turnover', -21, -42, NULL, 1),
        ('Rebound', 2, 4, NULL, 1),
        ('Made 3-Point Shot', 46, 69, 100, 1),
        ('Missed 3-Point Shot', -30, NULL, -100, 1),
        ('Made 2-Point Shot', 22, 33, 60, 1),
        ('Missed 2-Point Shot', -14, NULL, 0, 1),
        ('Made Free Throw', 5, 10, NULL, 1),
        ('Missed Free Throw', -15, -30, NULL, 1),
        ('Other', 0, NULL, NULL, NULL)
)
SELECT
    labels.*,
    base_label,
    credited_slot,
    CASE
        WHEN event_type LIKE '%Seconds)' THEN last_ten_seconds
        WHEN event_type LIKE '%Margin)' THEN clutch_margin
        ELSE plain
    END AS milli,
    CASE season_type WHEN 'Playoffs' THEN 15 WHEN 'Finals' THEN 20 ELSE 10 END AS tenths,
    [player1_id, player2_id, player3_id][credited_slot] AS player_id,
    [player1_name, player2_name, player3_name][credited_slot] AS player_name
FROM (
    SELECT *, unnest(string_split(event_types, '; ')) AS event_type FROM $labelled_late_rows
) AS labels
JOIN weights ON base_label = split_part(event_type, ' (', 1)
