WITH line AS (
    SELECT
        if(count(DISTINCT earlier) > 1, regr_slope(later, earlier), 0) AS slope,
        avg(later) - slope * avg(earlier) AS intercept
    FROM $season_pair_rows
)
SELECT
    player_id,
    season + 1 AS forecast_season,
    season_mean AS last_mean,
    (SELECT intercept FROM line) + (SELECT slope FROM line) * season_mean AS forecast_mean
FROM $season_total_rows
QUALIFY season = max(season) OVER ()
