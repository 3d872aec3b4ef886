"""Predict the probability of making a shot from the features known at release.

A logistic regression on shot type, value and distance estimates difficulty. Each shooter then gets
a log-odds offset, shrunk towards 0 for small samples. The offsets are stored in a table rather than
as model coefficients, because the number of shooters grows with the data.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.common import sum_where
from lastfive.functions.events import is_participant
from lastfive.models import logistic

_INPUTS = ("eventmsgactiontype", "shot_value", "distance_ft")
_FEATURE_COUNT = 1024
_DISTANCE_BAND_FEET = 4
# Prior precision (1 / variance) of the shooter offsets, equivalent to about 160 shots at 50%.
_SHOOTER_PRECISION = 40.0


def train_difficulty(shots: DataFrame, path: str) -> None:
    """Fit and save only the difficulty model, using `shot_details` with `eventmsgactiontype`."""
    outcome_counts = shots.groupBy(*_INPUTS, F.col("made").alias("outcome")).count()
    logistic.fit(_with_features(outcome_counts), _FEATURE_COUNT, f"{path}/difficulty")


def train(shots: DataFrame, path: str) -> None:
    """Fit the difficulty model and the shooter offsets, and save both under a new path."""
    train_difficulty(shots, path)
    baseline_prob = F.col("average_chance")
    residual_sum = F.sum(F.col("made").cast("int") - baseline_prob)
    offset = residual_sum / (
        F.sum(baseline_prob * (1 - baseline_prob)) + _SHOOTER_PRECISION
    )
    shooters = (
        with_baseline_probability(shots, path)
        .groupBy("player_id")
        .agg(offset.alias("shift"))
    )
    shooters.write.parquet(f"{path}/shooters")


def with_baseline_probability(shots: DataFrame, path: str) -> DataFrame:
    """Add `average_chance`, the saved model's make probability for an average shooter."""
    predictions = logistic.predict(_with_features(shots), f"{path}/difficulty")
    return predictions.select(*shots.columns, F.col("chance").alias("average_chance"))


def predict(shots: DataFrame, path: str) -> DataFrame:
    """Add `make_probability` using the saved model. Unseen shooters are treated as average."""
    reader = shots.sparkSession.read.schema("player_id bigint, shift double")
    baseline_prob = F.col("average_chance")
    make_weight = baseline_prob * F.exp(F.zeroifnull("shift"))
    return (
        with_baseline_probability(shots, path)
        .join(reader.parquet(f"{path}/shooters"), "player_id", "left")
        .select(
            *shots.columns,
            (make_weight / (make_weight + 1 - baseline_prob)).alias("make_probability"),
        )
    )


def shot_making(shots: DataFrame, path: str) -> DataFrame:
    """Compare each shooter's points with an average shooter's expected points on the same shots.

    `z_score` is the points above expected, divided by their standard deviation under the baseline.
    """
    baseline_prob = F.col("average_chance")
    shot_value = F.col("shot_value")
    points = sum_where(F.col("made"), "shot_value")
    expected_points = F.sum(baseline_prob * shot_value)
    stddev = F.sqrt(
        F.sum(baseline_prob * (1 - baseline_prob) * shot_value * shot_value)
    )
    return (
        with_baseline_probability(shots.where(is_participant("player_id")), path)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("shots"),
            points.alias("points"),
            expected_points.alias("expected_points"),
            (points - expected_points).alias("points_above_expected"),
            F.try_divide(points - expected_points, stddev).alias("z_score"),
        )
    )


def _with_features(shots: DataFrame) -> DataFrame:
    distance_bucket = F.floor(F.col("distance_ft") / _DISTANCE_BAND_FEET)
    categorical_columns = {
        "_kind": F.concat_ws("/", "shot_value", "eventmsgactiontype"),
        "_range": F.concat_ws("/", "shot_value", distance_bucket),
    }
    hasher = FeatureHasher(
        numFeatures=_FEATURE_COUNT,
        inputCols=list(categorical_columns),
        outputCol="features",
    )
    return hasher.transform(shots.withColumns(categorical_columns))
