"""Fit and calibrate a logistic regression on hashed n-grams, and use it to score document quality."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.llm.batches import Words, to_list_array, map_slices
from lastfive.llm.columns import text_or_empty, unique_column_name
from lastfive.llm.quality.features import NUM_FEATURES, hashed_ngrams
from lastfive.llm.quality.statistics import (
    STATISTICS,
    split_ascii_words,
    fails_base_rule,
    text_statistics,
)
from lastfive.llm.training import sample_labelled_docs
from lastfive.workspace import scratch_tables

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 8_000

_CALIBRATION_FOLDS = 4
_L2_REG_PARAM = 1e-4
_MAX_ITERATIONS = 25
# Each task returns a dense gradient on every iteration, so keep partitions large.
_ROWS_PER_TASK = 2_500


@dataclass(frozen=True)
class QualityModel:
    """A linear model whose log odds of high quality are `bias` plus the weighted sum of features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the log odds for each text, given its tokenized `words`."""
        rows, features, values = hashed_ngrams(texts, words)
        return (
            np.bincount(rows, self.weights[features] * values, len(texts)) + self.bias
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> QualityModel:
    """Train a model on at most `max_training_rows` documents labelled 0 or 1 in `labels.quality`.

    Three quarters of the sample are used for fitting and the rest for calibration. Identical texts
    stay in the same split. See `sample_labelled_docs` for null and duplicate label handling. If the
    training split lacks either class, every text scores 0.5 and the base rule decides.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(
            sample_labelled_docs(
                docs, labels, "quality", max_training_rows, text, doc_id
            )
        )
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        if sample.where(~is_calibration).select("label").distinct().count() < 2:
            return QualityModel(np.zeros(NUM_FEATURES, np.float32), 0.0)
        train_set = sample.where(~is_calibration).coalesce(
            max_training_rows // _ROWS_PER_TASK + 1
        )
        return _calibrate(
            _fit_logistic_regression(train_set), sample.where(is_calibration)
        )


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add the `STATISTICS` columns, `base_failed`, `kept` and `quality` (probability of high quality).

    A text is kept if it passes the base rule and `quality >= threshold`. Null and empty texts have
    no words and fail that rule. Texts are scored independently and never truncated, so duplicate
    rows get identical results and empty input produces empty output. Requires no shuffle.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = split_ascii_words(texts)
        fields = [
            *text_statistics(texts, words),
            _logistic(model.log_odds(texts, words)),
        ]
        return pa.StructArray.from_arrays(fields, [*STATISTICS, "quality"])

    result_type = f"struct<{', '.join(f'{field}: long' for field in STATISTICS)}, quality: double>"
    temp_col = unique_column_name(docs, "measures")
    metrics = F.col(temp_col)
    output_columns = {
        **{field: metrics[field] for field in STATISTICS},
        "base_failed": fails_base_rule(metrics),
        "kept": ~fails_base_rule(metrics) & (metrics.quality >= threshold),
        "quality": metrics.quality,
    }
    scored = docs.withColumn(
        temp_col, map_slices(text_or_empty(text), compute_metrics, result_type)
    )
    return scored.withColumns(output_columns).drop(temp_col)


def platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out log odds (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the slope is finite even for perfectly separable data.
    """
    num_positive = np.sum(labels == 1)
    num_negative = np.sum(labels == 0)
    if not num_positive or not num_negative:
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design, params = np.column_stack([log_odds, np.ones(len(labels))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(_MAX_ITERATIONS):
        probabilities = _logistic(design @ params)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        params = min((params + step / 2**halvings for halvings in range(10)), key=loss)
    return float(params[0]), float(params[1])


def _fit_logistic_regression(sample: DataFrame) -> QualityModel:
    vectors = sample.select(
        "label", map_slices(F.col("text"), _to_sparse_vectors, VectorUDT()).alias("row")
    )
    lr_model = LogisticRegression(
        featuresCol="row",
        regParam=_L2_REG_PARAM,
        maxIter=_MAX_ITERATIONS,
        standardization=False,
    ).fit(vectors)
    return QualityModel(
        lr_model.coefficients.toArray().astype(np.float32), lr_model.intercept
    )


def _calibrate(model: QualityModel, sample: DataFrame) -> QualityModel:
    log_odds = map_slices(
        F.col("text"),
        lambda texts: pa.array(model.log_odds(texts, split_ascii_words(texts))),
        "double",
    )
    scored = sample.select(log_odds, "label").toArrow()
    slope, intercept = platt_scaling(*(column.to_numpy() for column in scored.columns))
    return QualityModel(model.weights * slope, model.bias * slope + intercept)


def _to_sparse_vectors(texts: pa.Array) -> pa.Array:
    """Return each text's features in the struct layout of a Spark sparse vector."""
    rows, features, values = hashed_ngrams(texts, split_ascii_words(texts))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    fields = [
        np.zeros(len(texts), np.int8),
        np.full(len(texts), NUM_FEATURES, np.int32),
        to_list_array(offsets, features.astype(np.int32)),
        to_list_array(offsets, values),
    ]
    return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
