"""Parse clocks, margins, weeks and timestamps. No input value raises, with or without ANSI mode."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastfive.rules import STANDARD, UNKNOWN_PHASE, Rules

UNREADABLE_CLOCK = -1
MICROS_PER_SECOND = 1_000_000

# Minutes 0-23 and seconds 0-59. Spreadsheets append a third component, which is ignored.
_CLOCK_PATTERN = r"^ *(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9])? *\z"
_MARGIN_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
_FRACTION_ONLY_PATTERN = r"^ *[+-]?\.[0-9]+ *\z"


def clock_seconds(clock: Column) -> Column:
    """Parse a clock such as '4:35' or '04:35:00' into seconds left in the period; -1 if invalid."""
    minutes = F.substring_index(clock, ":", 1).try_cast("int")
    seconds = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast(
        "int"
    )
    return F.when(clock.rlike(_CLOCK_PATTERN), minutes * 60 + seconds).otherwise(
        UNREADABLE_CLOCK
    )


def clock_text(clock: Column, data_type: str) -> Column:
    """Cast a clock to a string, restoring values like '4:35' that were inferred as timestamps."""
    if data_type.startswith("timestamp"):
        return F.date_format(clock, "H:mm")
    return clock.cast("string")


def margin_value(margin: Column) -> Column:
    """Parse a home-minus-visitor margin, truncating decimals; 0 for exactly 'TIE', null if invalid."""
    integer_part = F.substring_index(margin, ".", 1).try_cast("int")
    is_tied = (margin == "TIE") | margin.rlike(_FRACTION_ONLY_PATTERN)
    return F.when(margin.rlike(_MARGIN_PATTERN), integer_part).when(is_tied, 0)


def margin_text(margin: Column, data_type: str) -> Column:
    """Cast a margin to a string, truncating floating-point values to avoid scientific notation."""
    if data_type in ("float", "double"):
        return margin.try_cast("bigint").cast("string")
    return margin.cast("string")


@cache
def season_type(week: str, rules: Rules = STANDARD) -> Column:
    """Map a week column to its season phase name, or 'Unknown' if no phase matches."""
    matches = [
        F.when(F.col(week).between(phase.first_week, phase.last_week), phase.name)
        for phase in rules.phases
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN_PHASE))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between two `timestamp_ntz` values.

    `timestamp_diff` would interpret both in the session time zone and be off by an hour across
    daylight saving time transitions.
    """
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two `timestamp_ntz` values, floored; may be negative."""
    return F.floor(micros_between(start, end) / MICROS_PER_SECOND)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` value in UTC to microseconds since the Unix epoch."""
    return micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)
