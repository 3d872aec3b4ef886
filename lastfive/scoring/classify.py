"""Label plays from the text of their descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions import labels
from lastfive.functions.events import DESCRIPTION_COLUMNS
from lastfive.rules import OTHER, STANDARD, Rules


def with_description_defaults(plays: DataFrame) -> DataFrame:
    """Replace null descriptions with empty strings."""
    return plays.fillna("", subset=list(DESCRIPTION_COLUMNS))


def with_keyword_flags(plays: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add the nine `is_...` keyword flags and `last_ten`. Requires a `seconds_remaining` column."""
    is_last_ten = labels.in_last_ten(F.col("seconds_remaining"))
    flags = {**labels.keyword_flags(rules.keywords), "last_ten": is_last_ten}
    return with_description_defaults(plays).withColumns(flags)


def classify(clutch_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add a `..._label` column per rule and an ordered `event_types` label array to clutch plays.

    The array is never empty: plays with no matching rule or no type code default to 'Other'.
    """
    rule_columns = labels.label_rules(rules)
    fallback = F.when(F.coalesce(*rule_columns).isNull(), OTHER)
    return (
        with_keyword_flags(clutch_df, rules)
        .withColumns(dict(rule_columns))
        .withColumn("event_types", F.array_compact(F.array(*rule_columns, fallback)))
    )


def explode_labels(classified_df: DataFrame) -> DataFrame:
    """Explode `event_types` into one `event_type` row per play and label."""
    # explode_outer avoids Spark's implicit non-empty filter, which would re-evaluate the text rules.
    return classified_df.withColumn("event_type", F.explode_outer("event_types"))
