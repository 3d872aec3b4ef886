-- Every line of the *.csv files, with its fields and the reason to refuse it, if any.
WITH split AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM play_file_lines
    WHERE suffix(file_name, '.csv')
), headers AS (
    SELECT file_name, len(f) AS width
    FROM split
    WHERE line_no = 1 AND well_formed AND [lower(field) FOR field IN f[1:16]] = [
        'game_id', 'eventnum', 'period', 'week_of_season', 'pctimestring', 'scoremargin',
        'eventmsgtype', 'eventmsgactiontype', 'homedescription', 'visitordescription',
        'player1_id', 'player1_name', 'player2_id', 'player2_name', 'player3_id', 'player3_name'
    ]
)
SELECT
    *,
    line_no > 1 AND line_text <> '' AS is_data,
    CASE
        WHEN width IS NULL THEN 'header'
        WHEN NOT well_formed OR len(f) <> width THEN 'shape'
        WHEN list_bool_or([
            NOT regexp_full_match(f[i], '[+-]?[0-9]+')
                OR try_cast(f[i] AS BIGINT) IS NULL
                OR (i IN (3, 4, 7, 8) AND try_cast(f[i] AS INT) IS NULL)
            FOR i IN [1, 2, 3, 4, 7, 8, 11, 13, 15] IF f[i] IS NOT NULL
        ]) THEN 'number'
        WHEN f[1] IS NULL OR f[2] IS NULL THEN 'key'
    END AS reason
FROM split LEFT JOIN headers USING (file_name)
