-- Every parsed play with its keyword flags.
SELECT
    *,
    home_text LIKE '%3PT%' OR visitor_text LIKE '%3PT%' AS is_three,
    (regexp_matches(home_text, 'DUNK|LAYUP|SHOT') AND home_text NOT LIKE '%3PT%')
        OR (regexp_matches(visitor_text, 'DUNK|LAYUP|SHOT') AND visitor_text NOT LIKE '%3PT%')
        AS is_two,
    home_text LIKE '%MISS%' OR visitor_text LIKE '%MISS%' AS is_miss,
    home_text LIKE '%FREE THROW%' OR visitor_text LIKE '%FREE THROW%' AS is_free_throw,
    home_text LIKE '%REBOUND%' OR visitor_text LIKE '%REBOUND%' AS is_rebound,
    home_text LIKE '%TURNOVER%' OR visitor_text LIKE '%TURNOVER%' AS is_turnover,
    home_text LIKE '%AST%' OR visitor_text LIKE '%AST%' AS is_assist,
    home_text LIKE '%STEAL%' OR visitor_text LIKE '%STEAL%' AS is_steal,
    home_text LIKE '%BLOCK%' OR visitor_text LIKE '%BLOCK%' AS is_block,
    seconds_remaining BETWEEN 1 AND 10 AS last_ten
FROM $parsed_plays
