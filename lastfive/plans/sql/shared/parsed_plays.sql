-- Every play with its phase, clock, own margin and upper-cased texts.
SELECT
    *,
    CASE
        WHEN week_of_season BETWEEN 1 AND 24 THEN 'Regular Season'
        WHEN week_of_season BETWEEN 25 AND 30 THEN 'Playoffs'
        WHEN week_of_season BETWEEN 31 AND 33 THEN 'Finals'
        ELSE 'Unknown'
    END AS season_type,
    CASE
        WHEN regexp_full_match(pctimestring, ' *[0-9]{1,2}(:[0-9]{1,2}){1,2} *')
            AND clock[1] <= 23 AND clock[2] <= 59 AND coalesce(clock[3], 0) <= 59
        THEN clock[1] * 60 + clock[2]
        ELSE -1
    END AS seconds_remaining,
    CASE
        WHEN scoremargin = 'TIE' THEN 0
        WHEN regexp_full_match(scoremargin, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
        THEN try_cast(
            regexp_extract(scoremargin, '-') || '0' || regexp_extract(scoremargin, '[ +-]*([0-9]*)', 1)
            AS INT
        )
    END AS margin,
    upper(replace(coalesce(homedescription, ''), 'ß', 'SS')) AS home_text,
    upper(replace(coalesce(visitordescription, ''), 'ß', 'SS')) AS visitor_text
FROM (SELECT *, try_cast(string_split(pctimestring, ':') AS TINYINT[])::INT[] AS clock FROM $plays)
