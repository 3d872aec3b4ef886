"""Column expressions for event label weights, label attributes and season phase multipliers.

Values are stored as fixed-point integers until display: `weight_milli` columns hold thousandths
of a win, and phase-weighted `score_units` columns hold ten-thousandths.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastfive.functions.common import lookup
from lastfive.functions.labels import base_label
from lastfive.rules import LABEL_KINDS, NEUTRAL_MULTIPLIER_TENTHS, STANDARD, Rules

MILLI_PER_WIN = 1_000
UNITS_PER_WIN = 10_000


@cache
def label_weight(rules: Rules = STANDARD) -> Column:
    """Return the weight of `event_type` in thousandths of a win, or 0 if not listed in `rules`."""
    return F.zeroifnull(lookup(rules.effective_weights, F.col("event_type"))).cast(
        "bigint"
    )


@cache
def label_trait(trait: str, label: str = "event_type") -> Column:
    """Look up a `LabelKind` field ('slot', 'family' or 'play_type') by label; null for 'Other'."""
    trait_by_label = {name: getattr(kind, trait) for name, kind in LABEL_KINDS.items()}
    return lookup(trait_by_label, base_label(F.col(label)))


@cache
def phase_multiplier(rules: Rules = STANDARD) -> Column:
    """Return the multiplier for `season_type` in tenths, defaulting to the neutral multiplier."""
    multipliers = {phase.name: phase.multiplier_tenths for phase in rules.phases}
    return F.coalesce(
        lookup(multipliers, F.col("season_type")), F.lit(NEUTRAL_MULTIPLIER_TENTHS)
    )


def milli_as_wins(weight_milli: Column | str) -> Column:
    """Convert thousandths of a win to wins, as a double."""
    return _to_column(weight_milli) / MILLI_PER_WIN


def units_as_wins(score_units: Column | str) -> Column:
    """Convert ten-thousandths of a win to wins, as a double."""
    return _to_column(score_units) / UNITS_PER_WIN


def _to_column(col_or_name: Column | str) -> Column:
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name
