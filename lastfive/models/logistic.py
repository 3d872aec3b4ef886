"""Shared helpers for probability models: train/test split by season and logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.workspace import checkpoint


def hold_out_latest_season(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (earlier seasons) and a holdout set (the latest season)."""
    df = checkpoint(df)
    latest_season = F.lit(df.agg(F.max("season")).first()[0])
    return df.where(F.col("season") < latest_season), df.where(
        F.col("season") == latest_season
    )


def fit(outcome_counts: DataFrame, feature_count: int, path: str) -> None:
    """Fit a logistic regression on (features, outcome, count) rows and save it to a new path.

    Adds one positive and one negative pseudo-observation with all-zero features, so the fit stays
    finite on single-class data and predicts a probability of 0.5 on empty input.
    """
    pseudo_observations = outcome_counts.sparkSession.range(
        0, 2, numPartitions=1
    ).select(
        array_to_vector(F.array_repeat(F.lit(0.0), feature_count)),
        F.col("id") == 1,
        F.lit(1),
    )
    training_df = checkpoint(
        outcome_counts.select("features", "outcome", "count")
        .union(pseudo_observations)
        .withColumn("label", F.col("outcome").cast("double"))
    )
    LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
        training_df
    ).save(path)


def predict(df: DataFrame, path: str) -> DataFrame:
    """Score `features` with the saved model and add the positive-class probability as `chance`."""
    predictions = LogisticRegressionModel.load(path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("chance")
    )
