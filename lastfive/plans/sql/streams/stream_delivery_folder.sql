SELECT
    file_name,
    bool_or(width IS NOT NULL) AS header_ok,
    count(*) FILTER (is_data AND reason IS NULL) AS accepted_lines,
    count(*) FILTER (is_data AND reason IS NOT NULL) AS refused_lines,
    count(DISTINCT try_cast(f[1] AS BIGINT)) FILTER (is_data AND reason IS NULL) AS game_count
FROM $checked_lines
GROUP BY ALL
