"""Audits for data quality issues that silently drop or distort plays during scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions import events, parsing
from lastfive.functions.common import null_as_false, sum_where
from lastfive.functions.labels import base_label
from lastfive.functions.weights import label_trait, milli_as_wins, units_as_wins
from lastfive.games.timeline import side_sign, build_timeline, with_sides
from lastfive.operators.partitions import splittable
from lastfive.operators.sequences import previous_non_null, running_sum
from lastfive.rules import OTHER, UNKNOWN_PHASE
from lastfive.scoring import situations
from lastfive.sources.schemas import PLAY_KEY
from lastfive.workspace import checkpoint


def play_quality(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Count duplicates, unparseable values, missing codes and out-of-order plays per game."""
    margin = F.col("margin")
    quality_checks = {
        "bad_clocks": F.col("seconds_remaining") == parsing.UNREADABLE_CLOCK,
        "bad_margins": F.col("scoremargin").isNotNull() & margin.isNull(),
        "null_periods": F.col("period").isNull(),
        "null_codes": F.col("eventmsgtype").isNull()
        | F.col("eventmsgactiontype").isNull(),
        "unknown_weeks": parsing.season_type("week_of_season") == UNKNOWN_PHASE,
    }
    ends_game = (
        events.is_type(play_types.PERIOD_END)
        & situations.is_late_period()
        & (margin != 0)
    )
    flagged_plays = situations.with_clock_and_margin(plays).select(
        *PLAY_KEY,
        events.game_time().alias("game_time"),
        null_as_false(ends_game).alias("ends_game"),
        *(condition.alias(name) for name, condition in quality_checks.items()),
    )
    ordered_plays = situations.sequence_by_game(flagged_plays).scan(
        {
            "event_before": previous_non_null(F.col("eventnum")),
            "time_before": previous_non_null(F.col("game_time")),
        }
    )
    is_duplicate = F.col("eventnum").eqNullSafe(F.col("event_before"))
    game_metrics = ordered_plays.rows.groupBy("game_id").agg(
        F.count_if(~is_duplicate).alias("play_count"),
        F.count_if(is_duplicate).alias("repeated_rows"),
        *(
            F.count_if(~is_duplicate & F.col(name)).alias(name)
            for name in quality_checks
        ),
        F.count_if(F.col("game_time") < F.col("time_before")).alias("out_of_order"),
        F.bool_or("ends_game").alias("is_finished"),
    )
    listed_games = games.select("game_id", F.lit(True).alias("is_listed"))
    return game_metrics.join(listed_games, "game_id", "left").select(
        *game_metrics.drop("is_finished").columns,
        null_as_false(F.col("is_listed")).alias("is_listed"),
        "is_finished",
    )


def label_code_agreement(labels: DataFrame) -> DataFrame:
    """Compare weighted labels with play type codes to measure credit from false keyword matches."""
    matches_play_type = F.when(
        F.col("base_label") == OTHER, ~events.is_ball_play()
    ).otherwise(F.col("eventmsgtype") == label_trait("play_type", "base_label"))
    return (
        labels.groupBy(
            base_label(F.col("event_type")).alias("base_label"), "eventmsgtype"
        )
        .agg(
            F.count("*").alias("label_count"),
            milli_as_wins(F.sum("weight_milli")).alias("total_ewpa"),
        )
        .withColumn("agrees", matches_play_type)
    )


def chance_match_scores(credits: DataFrame) -> DataFrame:
    """Score each named player with and without credits that conflict with the play type code.

    A keyword inside a surname causes a false positive on every play involving that player, so the
    bias grows with playing time instead of averaging out.
    """
    is_false_positive = F.col("eventmsgtype") != label_trait("play_type")
    return (
        credits.where(F.col("player_name").isNotNull())
        .groupBy("player_id", "player_name")
        .agg(
            F.count_if(is_false_positive).alias("chance_credits"),
            units_as_wins(F.sum("score_units")).alias("total_clutchscore"),
            units_as_wins(sum_where(is_false_positive, "score_units")).alias(
                "chance_score"
            ),
            units_as_wins(sum_where(~is_false_positive, "score_units")).alias(
                "confirmed_score"
            ),
        )
    )


def name_variants(plays: DataFrame) -> DataFrame:
    """Return each distinct (id, name) pair with the number of names per id and ids per name."""
    player_cols = [
        f"player{slot}_{field}"
        for slot in events.PLAYER_SLOTS
        for field in ("id", "name")
    ]
    mention_counts = checkpoint(
        plays.select(*PLAY_KEY, *player_cols)
        .distinct()
        .select(F.inline(events.participants()))
        .where(events.is_participant("player_id") & F.col("player_name").isNotNull())
        .groupBy("player_id", "player_name")
        .agg(F.count("*").alias("mentions"))
    )
    most_frequent_name = F.min(F.struct(-F.col("mentions"), "player_name"))[
        "player_name"
    ]
    id_stats = mention_counts.groupBy("player_id").agg(
        F.count("*").alias("spellings"), most_frequent_name.alias("preferred_name")
    )
    name_stats = mention_counts.groupBy("player_name").agg(
        F.count("*").alias("ids_with_name")
    )
    return (
        mention_counts.join(splittable(id_stats), "player_id")
        .join(splittable(name_stats), "player_name")
        .select(
            "player_id",
            "player_name",
            "mentions",
            "spellings",
            "ids_with_name",
            (F.col("player_name") == F.col("preferred_name")).alias("is_preferred"),
        )
    )


def margin_reconciliation(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return plays whose recorded margin differs from the previous margin plus net points since."""
    is_scoring_type = events.is_type(play_types.MADE_SHOT, play_types.FREE_THROW)
    relevant_plays = plays.where(is_scoring_type | F.col("scoremargin").isNotNull())
    # The drift between recorded and computed margins changes only at plays with a discrepancy.
    margin = F.col("margin")
    drift = F.col("margin") - F.col("counted_margin")
    timeline_with_drift = (
        with_sides(build_timeline(relevant_plays), games)
        .scan({"counted_margin": running_sum(side_sign() * F.col("points"))})
        .where(margin.isNotNull())
        .scan({"drift_before": previous_non_null(drift, default=0)})
    )
    discrepancy = drift - F.col("drift_before")
    return timeline_with_drift.rows.where(discrepancy != 0).select(
        *PLAY_KEY,
        margin.alias("recorded_margin"),
        (margin - discrepancy).alias("expected_margin"),
        discrepancy.alias("gap"),
    )


def unlabelled_words(classified_plays: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find candidate keywords that occur in at least `min_percent` of unlabelled ball plays.

    Counts are exact and partially aggregated before the shuffle, so no sketch is needed.
    """
    text = F.upper(F.concat_ws(" ", *events.DESCRIPTION_COLUMNS))
    unlabelled_plays = (
        classified_plays.where(events.is_ball_play())
        .withColumn("event_type", F.explode_outer("event_types"))
        .where(F.col("event_type") == OTHER)
        .select(*PLAY_KEY, text.alias("text"))
        .distinct()
    )
    # The leading space adds an empty token to every play, so its count is the total play count.
    words = F.array_distinct(F.split(F.concat(F.lit(" "), "text"), "[^A-Z]+"))
    word_counts = checkpoint(
        unlabelled_plays.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("approx_plays"))
    )
    total_plays = word_counts.agg(F.max("approx_plays")).scalar()
    return word_counts.withColumn("total_plays", total_plays).where(
        (F.col("word") != "")
        & (F.col("approx_plays") * 100 >= F.col("total_plays") * min_percent)
    )
