WITH newest AS (
    SELECT * FROM play_revisions
    QUALIFY row_number() OVER (
        PARTITION BY game_id, eventnum ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)
SELECT *, NULL::BIGINT AS revision_id
FROM $distinct_plays ANTI JOIN newest USING (game_id, eventnum)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, is_delete) FROM newest WHERE NOT is_delete
