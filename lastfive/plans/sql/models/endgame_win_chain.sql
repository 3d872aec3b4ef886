WITH RECURSIVE fourth AS (
    SELECT * FROM $timeline_rows
    WHERE period = 4
    QUALIFY bool_or(seconds_remaining = 0) OVER (PARTITION BY game_id)
), at_marks AS (
    SELECT game_id, mark, greatest(least(arg_max(margin_after, eventnum), 10), -10) AS margin
    FROM fourth JOIN range(0, 301, 10) AS marks (mark) ON seconds_remaining >= mark
    GROUP BY ALL
), moves AS (
    SELECT
        a.margin AS origin,
        b.margin AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.margin) AS share
    FROM at_marks AS a JOIN at_marks AS b ON a.game_id = b.game_id AND b.mark = a.mark - 10
    GROUP BY a.margin, b.margin
), chain AS (
    SELECT m::INT AS origin, coalesce(target, m) AS target, coalesce(share, 1) AS share
    FROM range(-10, 11) AS margins (m) LEFT JOIN moves ON origin = m
), chances (seconds_remaining, margin, win_probability) AS (
    SELECT 0, m::INT, (sign(m) + 1) / 2 FROM range(-10, 11) AS margins (m)
    UNION ALL
    SELECT seconds_remaining + 10, origin, sum(share * win_probability)
    FROM chances JOIN chain ON target = margin
    WHERE seconds_remaining < 300
    GROUP BY ALL
)
SELECT * FROM chances
