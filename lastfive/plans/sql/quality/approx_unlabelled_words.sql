WITH unlabelled AS (
    SELECT DISTINCT game_id, eventnum, home_text || ' ' || visitor_text AS text
    FROM $clutch_rows
    WHERE event_types = 'Other' AND eventmsgtype BETWEEN 1 AND 5
)
SELECT word, count(*) AS approx_plays, (SELECT count(*) FROM unlabelled) AS total_plays
FROM (SELECT unnest(list_distinct(regexp_extract_all(text, '[A-Z]+'))) AS word FROM unlabelled)
GROUP BY word
HAVING count(*) * 50 >= (SELECT count(*) FROM unlabelled)
