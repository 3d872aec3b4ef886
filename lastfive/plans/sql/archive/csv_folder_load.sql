SELECT
    file_name,
    line_no,
    try_cast(f[1] AS BIGINT) AS game_id,
    try_cast(f[2] AS BIGINT) AS eventnum,
    try_cast(f[3] AS INT) AS period,
    try_cast(f[4] AS INT) AS week_of_season,
    f[5] AS pctimestring,
    f[6] AS scoremargin,
    try_cast(f[7] AS INT) AS eventmsgtype,
    try_cast(f[8] AS INT) AS eventmsgactiontype,
    f[9] AS homedescription,
    f[10] AS visitordescription,
    try_cast(f[11] AS BIGINT) AS player1_id,
    f[12] AS player1_name,
    try_cast(f[13] AS BIGINT) AS player2_id,
    f[14] AS player2_name,
    try_cast(f[15] AS BIGINT) AS player3_id,
    f[16] AS player3_name
FROM $checked_lines
WHERE is_data AND reason IS NULL
