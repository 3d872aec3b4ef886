"""Identify clutch time: the final minutes of the fourth quarter and overtime in a close game."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.functions import parsing
from lastfive.operators.sequences import Sequences, last_non_null, sequences
from lastfive.rules import STANDARD, Rules

# The columns required to determine whether a play is clutch.
SITUATION_COLUMNS = ("game_id", "eventnum", "period", "pctimestring", "scoremargin")


def is_late_period(rules: Rules = STANDARD) -> Column:
    """Check whether a play is in a late period (by default, the fourth quarter or overtime)."""
    return F.col("period") >= rules.first_period


def is_final_minutes(rules: Rules = STANDARD) -> Column:
    """Check whether a play is in its period's final minutes. Unparseable clocks never match."""
    return F.col("seconds_remaining").between(0, rules.max_seconds)


def is_clutch_relevant(rules: Rules = STANDARD) -> Column:
    """Check whether a late-period play could be clutch or supply the margin for a clutch play."""
    return F.col("scoremargin").isNotNull() | is_final_minutes(rules)


def is_close(margin_column: str, rules: Rules = STANDARD) -> Column:
    """Check whether the absolute margin is at most `rules.max_margin`."""
    return F.col(margin_column).between(-rules.max_margin, rules.max_margin)


def sequence_by_game(
    plays: DataFrame, *, distinct: bool = False, source: DataFrame | None = None
) -> Sequences:
    """Partition plays by game and order them by `eventnum`. See `sequences` for the options."""
    return sequences(plays, "game_id", ["eventnum"], distinct=distinct, source=source)


def with_season_type(plays: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add `season_type`, the season phase derived from `week_of_season`."""
    return plays.withColumn("season_type", parsing.season_type("week_of_season", rules))


def with_clock_and_margin(plays: DataFrame) -> DataFrame:
    """Add each play's parsed `seconds_remaining` and `margin`, for any source column types."""
    column_types = {name.lower(): data_type for name, data_type in plays.dtypes}
    seconds, margin = _parse_clock_and_margin(
        column_types["pctimestring"], column_types["scoremargin"]
    )
    return plays.withColumns({"seconds_remaining": seconds, "margin": margin})


def late_plays(plays: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Filter to late-period plays and parse their clocks and margins."""
    return with_clock_and_margin(plays.where(is_late_period(rules)))


def with_filled_margin(game_sequences: Sequences) -> DataFrame:
    """Add `filled_margin` by forward-filling `margin` over the given rows of each game."""
    return game_sequences.scan({"filled_margin": last_non_null(F.col("margin"))}).rows


def clutch_plays(
    plays: DataFrame, rules: Rules = STANDARD, source: DataFrame | None = None
) -> DataFrame:
    """Filter to clutch plays, keeping duplicates. `scoremargin` becomes a forward-filled integer.

    The forward fill runs after the period filter and before the clock filter, so a basket at 5:01
    of the fourth quarter can supply the margin but one in the third quarter cannot. See
    `sequences` for `source`.
    """
    game_sequences = sequence_by_game(late_plays(plays, rules), source=source)
    clutch_df = (
        with_filled_margin(game_sequences.where(is_clutch_relevant(rules)))
        .where(is_close("filled_margin", rules) & is_final_minutes(rules))
        .withColumn("scoremargin", F.col("filled_margin"))
        .drop("margin", "filled_margin")
    )
    return with_season_type(clutch_df, rules)


@cache
def _parse_clock_and_margin(clock_type: str, margin_type: str) -> tuple[Column, Column]:
    clock = parsing.clock_text(F.col("pctimestring"), clock_type)
    margin = parsing.margin_text(F.col("scoremargin"), margin_type)
    return parsing.clock_seconds(clock), parsing.margin_value(margin)
