"""Fit and apply the toxicity filter, which deobfuscates each text before scoring it."""

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from lastfive.llm.batches import map_slices
from lastfive.llm.columns import text_or_empty, unique_column_name
from lastfive.llm.toxicity.deobfuscation import deobfuscate
from lastfive.llm.toxicity.language_model import fit_language_model
from lastfive.llm.toxicity.lexicon import Lexicon, fit_lexicon
from lastfive.llm.training import sample_labelled_docs
from lastfive.workspace import scratch_tables

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 12_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size character language model and a lexicon. Inference requires no shuffle."""

    letter_costs: Broadcast
    lexicon: Lexicon

    def restored(self, text: Column | str) -> Column:
        """Lowercase the text and undo leetspeak, letter spacing and elongation."""
        return _deobfuscate_column(text, self.letter_costs)

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text is toxic.

        The score depends only on the full, untruncated text, so duplicate rows score the same.
        Null or empty text gets the baseline probability of a text without cues.
        """
        costs, lexicon = self.letter_costs, self.lexicon
        return map_slices(
            text_or_empty(text),
            lambda texts: lexicon.score(deobfuscate(texts, costs.value)),
            "double",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> ToxicityModel:
    """Fit the language model on all documents and the lexicon on those labelled in `labels.toxic`.

    The lexicon uses at most `max_training_rows` labelled rows; see `sample_labelled_docs` for how
    null and duplicate labels are handled. Empty `docs` or `labels` produce a model that rejects
    nothing.
    """
    spark = docs.sparkSession
    costs = spark.sparkContext.broadcast(fit_language_model(docs, text))
    sample = sample_labelled_docs(
        docs, labels, "toxic", max_training_rows, text, doc_id
    )
    with scratch_tables(spark) as materialize:
        lexicon = fit_lexicon(
            materialize(sample.withColumn("text", _deobfuscate_column("text", costs)))
        )
    return ToxicityModel(costs, lexicon)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that score below the threshold, unchanged."""
    score_col = unique_column_name(docs, "toxicity")
    scored_docs = docs.withColumn(score_col, model.score(text))
    return scored_docs.where(scored_docs[score_col] < threshold).drop(score_col)


def _deobfuscate_column(text: Column | str, costs: Broadcast) -> Column:
    return map_slices(
        text_or_empty(text), lambda texts: deobfuscate(texts, costs.value), "string"
    )
