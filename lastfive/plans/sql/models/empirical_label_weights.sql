SELECT event_type, play_count, standard_ewpa, if(abs(mean) <= 1e-12, 0, mean) AS measured_ewpa
FROM (
    SELECT
        event_type,
        count(*) AS play_count,
        milli / 1000 AS standard_ewpa,
        avg(if(base_label IN ('STEAL', 'BLOCK'), -swing, swing)) AS mean
    FROM $swing_rows
    JOIN (SELECT DISTINCT game_id, eventnum, event_type, base_label, milli FROM $label_rows)
        USING (game_id, eventnum)
    GROUP BY event_type, milli
)
