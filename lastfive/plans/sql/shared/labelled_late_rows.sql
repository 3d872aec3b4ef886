-- Late plays with their labels, whether or not they are clutch.
WITH shots AS (
    SELECT
        *,
        CASE WHEN is_three THEN 3 WHEN is_two THEN 2 END AS n,
        CASE WHEN last_ten THEN ' (Last 10 Seconds)' ELSE '' END AS timed,
        eventmsgtype IS NOT NULL AS coded,
        coalesce(player1_name, player2_name, player3_name) IS NOT NULL AS named,
        filled_margin BETWEEN -6 AND 6 AND seconds_remaining BETWEEN 0 AND 300 AS is_clutch
    FROM $late_rows
), ruled AS (
    SELECT
        *,
        CASE WHEN coded AND is_assist THEN 'Assist' || timed END AS assist_label,
        CASE WHEN coded AND is_steal THEN 'STEAL' || timed END AS steal_label,
        CASE WHEN coded AND is_block THEN 'BLOCK' || timed END AS block_label,
        CASE WHEN coded AND is_turnover AND named THEN 'Turnover' || timed END AS turnover_label,
        CASE WHEN coded AND is_rebound AND named THEN 'Rebound' || timed END AS rebound_label,
        CASE
            WHEN NOT coded OR eventmsgactiontype IS NULL THEN NULL
            WHEN is_miss AND last_ten AND filled_margin BETWEEN -n AND n
                THEN 'Missed ' || n || '-Point Shot (Clutch Margin)'
            WHEN is_miss THEN 'Missed ' || n || '-Point Shot'
            WHEN last_ten AND filled_margin BETWEEN -n AND 0
                THEN 'Made ' || n || '-Point Shot (Clutch Margin)'
            ELSE 'Made ' || n || '-Point Shot' || timed
        END AS shot_label,
        CASE
            WHEN coded AND is_free_throw
                THEN if(is_miss, 'Missed', 'Made') || ' Free Throw' || timed
        END AS free_throw_label
    FROM shots
)
SELECT
    *,
    coalesce(nullif(concat_ws(
        '; ', assist_label, steal_label, block_label, turnover_label, rebound_label, shot_label,
        free_throw_label
    ), ''), 'Other') AS event_types
FROM ruled
