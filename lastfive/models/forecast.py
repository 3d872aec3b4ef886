"""Forecast next season's clutch score per game with simple linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.common import has_multiple_values
from lastfive.players.form import season_pairs, season_totals
from lastfive.workspace import checkpoint, store


def next_season_forecast(game_totals: DataFrame, path: str) -> DataFrame:
    """Fit a regression on all pairs of consecutive seasons, save it to a new path, and apply it.

    Returns a forecast for each player in the latest season, or nulls if there are no training pairs.
    """
    seasons = checkpoint(season_totals(game_totals))
    slope = F.when(
        has_multiple_values("earlier"), F.regr_slope("later", "earlier")
    ).otherwise(0.0)
    intercept = F.avg("later") - slope * F.avg("earlier")
    coefficients = season_pairs(seasons).agg(
        slope.alias("slope"), intercept.alias("intercept")
    )
    model = store(coefficients, path).first()

    last_mean = F.col("season_mean")
    return seasons.where(
        F.col("season") == seasons.agg(F.max("season")).scalar()
    ).select(
        "player_id",
        (F.col("season") + 1).alias("forecast_season"),
        last_mean.alias("last_mean"),
        (last_mean * model.slope + F.lit(model.intercept)).alias("forecast_mean"),
    )
