"""Lineups and scoring for each stint (the interval between two substitutions).

Lineups are used as recorded. See `quality.lineup_repair` for inferring incomplete lineups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import null_as_false, sum_where
from lastfive.functions.events import is_type
from lastfive.functions.weights import units_as_wins
from lastfive.games.timeline import (
    HOME,
    VISITOR,
    side_sign,
    build_timeline,
    with_sides,
    with_step_seconds,
)
from lastfive.operators.ranges import CHUNK, expand_ranges
from lastfive.operators.ranking import top_n_per_group
from lastfive.operators.sequences import (
    Sequences,
    last_non_null,
    previous_non_null,
    running_max,
    running_min,
    running_sum,
)

PLAYERS_ON_COURT = 5
REGULATION_SECONDS = 48 * 60

_STINT_TOTALS = ("seconds", "net_points", "clutch_seconds", "clutch_net_points")


def stint_timeline(plays: DataFrame, games: DataFrame, *extra_cols: str) -> Sequences:
    """Build the timeline of the games in `games`, with a running substitution count, `stint_no`."""
    is_substitution = null_as_false(is_type(play_types.SUBSTITUTION))
    timeline = build_timeline(plays, "player2_id", *extra_cols).scan(
        {"stint_no": running_sum(is_substitution.cast("int"))}
    )
    return with_sides(timeline, games)


def stints(
    plays: DataFrame, games: DataFrame, rosters: DataFrame, *, clutch_only: bool = False
) -> DataFrame:
    """Return one row per stint with its teams, lineups (sorted id arrays), duration and net points.

    With `clutch_only`, lineups are built and returned only for stints with nonzero clutch seconds
    or clutch net points.
    """
    timeline = with_step_seconds(stint_timeline(plays, games))
    is_selected = F.lit(not clutch_only) | F.expr(
        "clutch_seconds > 0 OR clutch_net_points != 0"
    )
    records = _union_lineup_records(_stint_totals(timeline), rosters, is_selected)
    ordered = timeline.derive(records, ["stint_no", "is_stint", "player_id"])
    ranges = _on_court_ranges(ordered)
    first = F.col("first")
    last = F.col("last")
    if ordered.is_split:
        expanded = expand_ranges(ranges, "game_id", "stint_no", first, last)
        per_stint = expanded.groupBy("game_id", CHUNK, "stint_no")
    else:
        expanded = ranges.withColumn("stint_no", F.explode(F.sequence(first, last)))
        per_stint = expanded.groupBy("game_id", "stint_no")

    def get_lineup(side: str) -> Column:
        team_id = F.col(f"stint.{side}_team_id")
        return F.sort_array(
            F.filter("on_court", lambda x: x.team_id == team_id).player_id
        )

    on_court = F.collect_list(F.struct("team_id", "player_id")).alias("on_court")
    return (
        per_stint.agg(F.first("stint", ignorenulls=True).alias("stint"), on_court)
        .where(F.col("stint").isNotNull())
        .select(
            "game_id",
            "stint_no",
            "stint.*",
            *(get_lineup(side).alias(f"{side}_lineup") for side in (HOME, VISITOR)),
        )
        .withColumn("is_complete", is_complete())
    )


def build_lineups(on_court: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per-player stint rows, flagged `is_home` or `is_visitor`, into lineups."""

    def collect_lineup(side: str) -> Column:
        player_id = F.when(F.col(f"is_{side}"), F.col("player_id"))
        return F.sort_array(F.collect_list(player_id)).alias(f"{side}_lineup")

    per_stint = on_court.groupBy("game_id", CHUNK, "stint_no")
    return per_stint.agg(
        collect_lineup(HOME), collect_lineup(VISITOR), *extra_aggs
    ).drop(CHUNK)


def is_complete() -> Column:
    """Return whether both lineups have exactly five players."""
    home, visitor = (
        F.size(f"{side}_lineup") == PLAYERS_ON_COURT for side in (HOME, VISITOR)
    )
    return null_as_false(home & visitor)


def format_lineup(lineup_col: str) -> Column:
    """Format a lineup array as comma-separated ids. An empty lineup gives an empty string."""
    return F.concat_ws(",", F.col(lineup_col).cast("array<string>")).alias(lineup_col)


def format_stints(stints: DataFrame) -> DataFrame:
    """Select the stint output columns, with lineups formatted as strings."""
    return stints.select(
        "game_id",
        F.col("stint_no").cast("int"),
        format_lineup("home_lineup"),
        format_lineup("visitor_lineup"),
        "is_complete",
        *_STINT_TOTALS,
    )


def team_stints(stints: DataFrame) -> DataFrame:
    """Unpivot each stint to one row per team, with its `lineup` and the `sign` for net points."""
    team_structs = [
        F.struct(
            F.col(f"{side}_team_id").alias("team_id"),
            F.col(f"{side}_lineup").alias("lineup"),
            F.lit(sign).alias("sign"),
        )
        for side, sign in ((HOME, 1), (VISITOR, -1))
    ]
    return stints.select(
        "game_id", "stint_no", *_STINT_TOTALS, F.inline(F.array(*team_structs))
    )


def plus_minus(stints: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute each player's time on court, plus-minus and clutch score per 48 clutch minutes."""
    sign = F.col("sign")
    player_totals = (
        team_stints(stints)
        .withColumn("player_id", F.explode("lineup"))
        .groupBy("player_id")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum(sign * F.col("net_points")).alias("plus_minus"),
            F.sum("clutch_seconds").alias("clutch_seconds"),
            F.sum(sign * F.col("clutch_net_points")).alias("clutch_plus_minus"),
        )
    )
    scores = credits.groupBy("player_id").agg(F.sum("score_units").alias("score_units"))
    score = units_as_wins(F.coalesce("score_units", F.lit(0)))
    return player_totals.join(scores, "player_id", "left").select(
        *player_totals.columns,
        score.alias("total_clutchscore"),
        F.try_divide(score * REGULATION_SECONDS, "clutch_seconds").alias(
            "score_per_48"
        ),
    )


def closing_lineups(stints: DataFrame, limit: int = 3) -> DataFrame:
    """Return each team's top `limit` five-player lineups by clutch seconds played."""
    lineup_totals = (
        team_stints(stints.where("is_complete"))
        .groupBy("team_id", format_lineup("lineup"))
        .agg(
            F.count_distinct(
                F.when(F.col("clutch_seconds") > 0, F.col("game_id"))
            ).alias("game_count"),
            F.sum("clutch_seconds").alias("clutch_seconds"),
            F.sum(F.col("sign") * F.col("clutch_net_points")).alias(
                "clutch_net_points"
            ),
        )
        .where(F.col("clutch_seconds") > 0)
    )
    return top_n_per_group(
        lineup_totals, ["team_id"], [F.desc("clutch_seconds"), "lineup"], limit
    ).select(
        "team_id",
        "place",
        "lineup",
        "game_count",
        "clutch_seconds",
        "clutch_net_points",
    )


def _stint_totals(timeline: Sequences) -> DataFrame:
    """Aggregate duration and net points per stint, with the players substituted at its start."""
    is_substitution = is_type(play_types.SUBSTITUTION)
    is_clutch = F.col("is_clutch")
    return (
        timeline.rows.withColumn("home_points", side_sign() * F.col("points"))
        .groupBy("game_id", "stint_no", "home_team_id", "visitor_team_id")
        .agg(
            F.sum("step_seconds").alias("seconds"),
            F.sum("home_points").alias("net_points"),
            sum_where(is_clutch, "step_seconds").alias("clutch_seconds"),
            sum_where(is_clutch, "home_points").alias("clutch_net_points"),
            F.max(F.when(is_substitution, F.col("player1_id"))).alias("leaving_id"),
            F.max(F.when(is_substitution, F.col("player2_id"))).alias("entering_id"),
        )
    )


def _union_lineup_records(
    totals: DataFrame, rosters: DataFrame, is_selected: Column
) -> DataFrame:
    """Union roster entries, substitution events and selected stints into one DataFrame.

    This lets a single shuffle by game co-locate all the rows needed to build its lineups.
    """
    player_id = F.col("player_id")
    roster_entries = rosters.dropDuplicates(["game_id", "player_id"]).select(
        "game_id", "player_id", "team_id", F.col("is_starter").alias("enters")
    )
    # The row with a null player_id represents the stint itself.
    player_ids = F.array_distinct(F.array("leaving_id", "entering_id", F.lit(None)))
    stint_struct = F.struct("home_team_id", "visitor_team_id", *_STINT_TOTALS)
    events = (
        totals.withColumn("player_id", F.explode(player_ids))
        .where(player_id.isNotNull() | is_selected)
        .select(
            "game_id",
            "stint_no",
            "player_id",
            (player_id == F.col("entering_id")).alias("enters"),
            F.when(player_id.isNull(), stint_struct).alias("stint"),
        )
    )
    records = events.unionByName(
        roster_entries.withColumn("stint_no", F.lit(0)), allowMissingColumns=True
    )
    return records.withColumn("is_stint", player_id.isNull())


def _on_court_ranges(records: Sequences) -> DataFrame:
    """Find the `first` and `last` selected stint of each interval a player spends on court.

    For a stint row, both bounds are its own stint number.
    """
    stint_no = F.col("stint_no")
    is_stint = F.col("is_stint")
    selected_stint = F.when(is_stint, stint_no)
    range_end = F.least(F.col("next_change") - 1, "last_wanted")
    bounds = {
        "first": running_min(selected_stint),
        "last_wanted": running_max(selected_stint),
    }
    return (
        records.scan(bounds, backward=True)
        .scan({"team_id": last_non_null(F.col("team_id"))}, within=["player_id"])
        .scan(
            {"next_change": previous_non_null(stint_no)},
            within=["player_id"],
            backward=True,
        )
        .rows.withColumn("last", F.when(is_stint, stint_no).otherwise(range_end))
        .where((is_stint | F.col("enters")) & (F.col("first") <= F.col("last")))
    )
