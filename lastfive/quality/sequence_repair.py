"""Restore the chronological order of plays and repair their clocks and score margins.

Parseable periods and clocks are never changed. A parseable margin is overwritten only when it is
inconsistent with the points scored on the surrounding plays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.functions import events, parsing
from lastfive.functions.common import null_as_false
from lastfive.games.timeline import HOME, VISITOR, side_sign, with_sides
from lastfive.operators.sequences import (
    Sequences,
    last_non_null,
    previous_non_null,
    running_max,
    running_sum,
)
from lastfive.scoring.situations import sequence_by_game, with_clock_and_margin
from lastfive.sources.schemas import PLAY_KEY


def repair_sequences(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return deduplicated plays with corrected `sequence_no`, period, clock and `margin_after`.

    `was_moved` flags plays that were logged after later ones. `clock_mended` and `margin_mended`
    flag plays whose original time or margin was missing, unparseable or incorrect.
    """
    log_ordered = with_sides(
        sequence_by_game(_parse_leniently(plays), distinct=True),
        games,
        listed_only=False,
    )
    log_ordered = log_ordered.scan(
        {
            "happened_at": last_non_null(F.col("logged_at")),
            "time_reached": running_max(events.game_time(), inclusive=False),
        }
    )
    wall_clock_order = ["happened_at", "eventnum"]
    game_time_ordered = (
        _repair_clocks(log_ordered.reordered(wall_clock_order))
        .with_columns({"game_time": events.game_time()})
        .reordered(["game_time", *wall_clock_order])
    )
    needs_margin = F.col("has_margin_text") | (F.col("points") > 0)
    return _repair_margins(game_time_ordered).rows.select(
        *PLAY_KEY,
        "sequence_no",
        "period",
        "seconds_remaining",
        "margin_after",
        null_as_false(F.col("game_time") < F.col("time_reached")).alias("was_moved"),
        (~F.col("had_time") & F.col("game_time").isNotNull()).alias("clock_mended"),
        (needs_margin & ~F.col("margin").eqNullSafe(F.col("margin_after"))).alias(
            "margin_mended"
        ),
    )


def apply_repairs(plays: DataFrame, repairs: DataFrame) -> DataFrame:
    """Renumber, repair and deduplicate plays for scoring, dropping any missing from `repairs`."""
    seconds = F.col("seconds_remaining")
    clock = F.format_string("%d:%02d", F.floor(seconds / 60), seconds % 60)
    repaired_columns = {
        "eventnum": F.col("sequence_no"),
        "pctimestring": F.when(seconds.isNotNull(), clock),
        "scoremargin": F.col("margin_after").cast("string"),
    }
    return (
        plays.drop("period", "pctimestring", "scoremargin")
        .join(repairs, list(PLAY_KEY))
        .withColumns(repaired_columns)
        .select(*plays.columns)
        .distinct()
    )


def _parse_leniently(plays: DataFrame) -> DataFrame:
    """Parse plays, accepting clocks with tenths of a second and margins such as 'tie' or '7?'."""
    clock = parsing.clock_seconds(F.substring_index("pctimestring", ".", 1))
    margin = parsing.margin_value(F.upper(F.btrim("scoremargin", F.lit(" ?"))))
    has_home_text, has_visitor_text = (
        null_as_false(F.col(column) != "") for column in events.DESCRIPTION_COLUMNS
    )
    described_side = F.when(has_home_text & ~has_visitor_text, HOME).when(
        has_visitor_text & ~has_home_text, VISITOR
    )
    return with_clock_and_margin(plays).select(
        *PLAY_KEY,
        "period",
        "margin",
        "player1_team_id",
        "logged_at",
        events.game_time().isNotNull().alias("had_time"),
        F.col("scoremargin").isNotNull().alias("has_margin_text"),
        F.nullif(clock, F.lit(parsing.UNREADABLE_CLOCK)).alias("seconds_remaining"),
        margin.alias("read_margin"),
        events.points_scored().alias("points"),
        described_side.alias("described_side"),
    )


def _repair_clocks(wall_clock_ordered: Sequences) -> Sequences:
    """Impute missing periods and clocks from the nearest timed plays in wall-clock order."""
    clock = F.col("seconds_remaining")
    known_time = F.when(
        events.game_time().isNotNull(), F.struct("period", clock, "happened_at")
    )
    prev_play = F.col("before")
    next_play = F.col("after")
    with_neighbours = wall_clock_ordered.scan(
        {"before": previous_non_null(known_time)}
    ).scan({"after": previous_non_null(known_time)}, backward=True)
    clock_restarted = clock > prev_play["seconds_remaining"]
    period = F.coalesce(
        "period",
        F.when(clock_restarted, next_play["period"]),
        prev_play["period"],
        next_play["period"],
    )

    def get_same_period_clock(neighbour: Column) -> Column:
        return F.when(
            neighbour["period"] == F.col("period"), neighbour["seconds_remaining"]
        )

    prev_clock = get_same_period_clock(prev_play)
    next_clock = get_same_period_clock(next_play)
    elapsed_fraction = F.try_divide(
        parsing.seconds_between(prev_play["happened_at"], F.col("happened_at")),
        parsing.seconds_between(prev_play["happened_at"], next_play["happened_at"]),
    )
    interpolated_clock = F.rint(
        prev_clock - (prev_clock - next_clock) * elapsed_fraction
    ).cast("int")
    return with_neighbours.with_columns({"period": period}).with_columns(
        {
            "seconds_remaining": F.coalesce(
                clock, interpolated_clock, prev_clock, next_clock
            )
        }
    )


def _repair_margins(game_time_ordered: Sequences) -> Sequences:
    """Recompute margins from cumulative points, offset to match the latest valid recorded margin.

    Drift is the recorded margin minus the computed margin. A missing scoring play shifts the drift
    permanently, whereas a mistyped margin is an isolated outlier: the neighbouring drifts match
    each other, or one of them matches once the recorded margin's sign is flipped.
    """
    computed_margin = F.col("counted_margin")
    recorded_margin = F.col("read_margin").cast("bigint")
    drift = recorded_margin - computed_margin
    flipped_drift = -recorded_margin - computed_margin
    neighbour_drifts = [F.col("drift_before"), F.col("drift_after")]
    is_outlier = ~null_as_false(drift.isin(*neighbour_drifts)) & null_as_false(
        (neighbour_drifts[0] == neighbour_drifts[1])
        | flipped_drift.isin(*neighbour_drifts)
    )
    return (
        game_time_ordered.with_columns({"side": F.coalesce("side", "described_side")})
        .scan(
            {
                "sequence_no": running_sum(F.lit(1)),
                "counted_margin": running_sum(side_sign() * F.col("points")),
            }
        )
        .scan({"drift_before": previous_non_null(drift, default=0)})
        .scan({"drift_after": previous_non_null(drift)}, backward=True)
        .scan({"believed_drift": last_non_null(F.when(~is_outlier, drift), default=0)})
        .with_columns({"margin_after": computed_margin + F.col("believed_drift")})
    )
