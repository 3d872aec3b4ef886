"""Play attributes derived from event type codes rather than keyword labels."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import any_of, null_as_false
from lastfive.functions.parsing import MICROS_PER_SECOND, micros_between

DESCRIPTION_COLUMNS = ("homedescription", "visitordescription")
PLAYER_SLOTS = (1, 2, 3)
NO_PARTICIPANT_ID = 0
LATE_AFTER_SECONDS = 60

_PERIOD_MULTIPLIER = 10_000


def is_type(*codes: int) -> Column:
    """Check whether the play has one of the given type codes; null if its code is null."""
    return F.col("eventmsgtype").isin(*codes)


def is_field_goal() -> Column:
    """Check whether the play is a field goal attempt, made or missed."""
    return is_type(play_types.MADE_SHOT, play_types.MISSED_SHOT)


def is_ball_play() -> Column:
    """Check whether the play indicates possession: a shot, free throw, rebound or turnover."""
    return F.col("eventmsgtype").between(play_types.MADE_SHOT, play_types.TURNOVER)


def is_participant(id_column: str) -> Column:
    """Check whether an id column identifies a player or a team. Never null."""
    return null_as_false(F.col(id_column) != NO_PARTICIPANT_ID)


def is_late_arrival() -> Column:
    """Check whether the play arrived more than a minute after its event time; null if unknown."""
    delay = micros_between(F.col("logged_at"), F.col("received_at"))
    return delay > LATE_AFTER_SECONDS * MICROS_PER_SECOND


@cache
def shot_value() -> Column:
    """Return a shot's point value: 3 if either description contains '3PT' (any case), else 2."""
    # Four substring searches cost less than upper-casing the text.
    variants = ("3PT", "3Pt", "3pT", "3pt")
    is_three = any_of(
        F.col(name).contains(variant)
        for variant in variants
        for name in DESCRIPTION_COLUMNS
    )
    return F.when(is_three, 3).otherwise(2)


def shot_distance() -> Column:
    """Extract the distance in feet from text such as "Ames 24' Jump Shot"; null if absent."""
    digits = F.regexp_extract(
        F.concat_ws("|", *DESCRIPTION_COLUMNS), " ([0-9]{1,2})'", 1
    )
    return F.nullif(digits, F.lit("")).cast("int")


@cache
def points_scored() -> Column:
    """Return the points scored on the play."""
    is_miss = any_of(F.upper(name).startswith("MISS ") for name in DESCRIPTION_COLUMNS)
    return (
        F.when(is_type(play_types.MADE_SHOT), shot_value())
        .when(is_type(play_types.FREE_THROW), F.when(is_miss, 0).otherwise(1))
        .otherwise(0)
    )


def game_time() -> Column:
    """Return a sort key that increases with game time; null without a period or a valid clock."""
    seconds = F.col("seconds_remaining")
    return F.when(
        seconds >= 0, F.col("period").cast("bigint") * _PERIOD_MULTIPLIER - seconds
    )


@cache
def participants() -> Column:
    """Return an array of three (slot, player_id, player_name) structs, including empty slots."""
    entries = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.col(f"player{slot}_id").alias("player_id"),
            F.col(f"player{slot}_name").alias("player_name"),
        )
        for slot in PLAYER_SLOTS
    ]
    return F.array(*entries)
