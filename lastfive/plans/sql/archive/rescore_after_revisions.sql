SELECT
    coalesce(a.player_id, b.player_id) AS player_id,
    coalesce(a.player_name, b.player_name) AS player_name,
    coalesce(a.season_type, b.season_type) AS season_type,
    a.adjusted_ewpa AS old_adjusted,
    b.adjusted_ewpa AS new_adjusted,
    ((coalesce(b.adjusted_ewpa, 0) - coalesce(a.adjusted_ewpa, 0)) * 10000)::BIGINT / 10000
        AS difference
FROM $clutch_scores(distinct_plays) AS a
FULL JOIN $clutch_scores(play_revisions_merge) AS b
    ON a.player_id = b.player_id
    AND a.player_name IS NOT DISTINCT FROM b.player_name
    AND a.season_type = b.season_type
WHERE a.adjusted_ewpa IS DISTINCT FROM b.adjusted_ewpa
