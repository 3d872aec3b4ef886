"""Predict a play's type code from its description, using naive Bayes on a binary bag of words."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.events import DESCRIPTION_COLUMNS
from lastfive.workspace import checkpoint

TEXTS = (*DESCRIPTION_COLUMNS, "neutraldescription")

_FEATURE_COUNT = 1 << 15


def train(plays: DataFrame, path: str) -> bool:
    """Train on the plays that have a type code and save the model. Return False if there are none."""
    training_df = checkpoint(
        _tokenize(plays.where(F.col("eventmsgtype").isNotNull()))
        .groupBy("words", "eventmsgtype")
        .count()
    )
    if training_df.isEmpty():
        return False
    stages = [
        StringIndexer(inputCol="eventmsgtype", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_FEATURE_COUNT,
            binary=True,
        ),
        NaiveBayes(weightCol="count"),
    ]
    indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(training_df).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="code", labels=indexer.labels
    )
    PipelineModel([hashing_tf, classifier, label_converter]).save(path)
    return True


def predict(plays: DataFrame, path: str) -> DataFrame:
    """Add a `predicted_type` column using the saved model."""
    predictions = PipelineModel.load(path).transform(_tokenize(plays))
    return predictions.select(
        *plays.columns, F.col("code").cast("int").alias("predicted_type")
    )


def _tokenize(plays: DataFrame) -> DataFrame:
    text = F.upper(F.concat_ws(" ", *TEXTS))
    return plays.withColumn("words", F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
