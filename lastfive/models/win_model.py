"""Home win probability model that smooths out the noise in the empirical table.

If scoring is a random walk, win probability depends on the margin divided by the square root of
the time remaining. The model is a logistic regression on that ratio and on a possession indicator
scaled the same way.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.common import clamp
from lastfive.models import logistic

# Larger margins are either decisive or data entry errors.
_MAX_MARGIN = 30
# Added to the time remaining, since the opponent can still respond to a last-second play.
_GRACE_SECONDS = 10
_FEATURE_COUNT = 2


def train(states: DataFrame, path: str) -> None:
    """Fit and save the model on `late_states` of decided games, aggregated by distinct state."""
    state_counts = states.groupBy(
        "seconds_remaining",
        clamp(F.col("margin_after"), _MAX_MARGIN).alias("margin_after"),
        "home_ball",
        F.col("home_won").alias("outcome"),
    ).count()
    logistic.fit(_with_features(state_counts), _FEATURE_COUNT, path)


def predict(states: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `win_probability` to `late_states`."""
    scored = logistic.predict(_with_features(states), path)
    return scored.select(*states.columns, F.col("chance").alias("win_probability"))


def _with_features(states: DataFrame) -> DataFrame:
    scale = F.sqrt(F.col("seconds_remaining") + _GRACE_SECONDS)
    lead = clamp(F.col("margin_after"), _MAX_MARGIN)
    possession = F.when(F.col("home_ball"), 1).otherwise(-1)
    return states.withColumn(
        "features", array_to_vector(F.array(lead / scale, possession / scale))
    )
