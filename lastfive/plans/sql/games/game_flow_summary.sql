SELECT
    game_id,
    arg_max(margin_after, eventnum) AS final_margin,
    count(*) FILTER (changes_lead) AS lead_changes,
    count(*) FILTER (changes_lead AND is_clutch) AS clutch_lead_changes,
    count(*) FILTER (margin_after = 0 AND margin_before <> 0) AS times_tied,
    CASE
        WHEN final_margin > 0 THEN greatest(max(-margin_after::BIGINT), 0)
        WHEN final_margin < 0 THEN greatest(max(margin_after), 0)
    END AS comeback,
    sum(if(is_clutch, step_seconds, 0))::BIGINT AS clutch_seconds
FROM (
    SELECT
        *,
        sign(margin_after) = -last_value(nullif(sign(margin_before), 0) IGNORE NULLS)
            OVER (PARTITION BY game_id ORDER BY eventnum) AS changes_lead
    FROM $timeline_rows
)
GROUP BY game_id
