WITH archived AS (SELECT * FROM $distinct_plays), delivered AS (SELECT * FROM $delivered_plays)
SELECT *, 'kept' AS origin FROM archived ANTI JOIN delivered USING (game_id, eventnum)
UNION ALL
SELECT *, 'added' FROM delivered ANTI JOIN archived USING (game_id, eventnum)
UNION ALL
SELECT *, 'replaced' FROM delivered SEMI JOIN archived USING (game_id, eventnum)
