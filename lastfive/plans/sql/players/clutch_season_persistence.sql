SELECT
    season,
    min_games,
    count(*) AS pair_count,
    CASE
        WHEN count(*) >= 3 AND count(DISTINCT earlier) > 1 AND count(DISTINCT later) > 1
        THEN corr(earlier, later)
    END AS correlation
FROM $season_pair_rows
JOIN (VALUES (1), (3), (10)) AS floors (min_games) ON fewest_games >= min_games
GROUP BY ALL
