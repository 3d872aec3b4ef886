"""Individual scoring steps run over the full archive, for inspecting each rule in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.functions.events import DESCRIPTION_COLUMNS, PLAYER_SLOTS
from lastfive.functions.labels import in_last_ten
from lastfive.functions.weights import label_trait, milli_as_wins, units_as_wins
from lastfive.plans.inputs import FEATURED_PLAYER, Inputs
from lastfive.scoring import classify, leaderboards, ledger, situations
from lastfive.sources.csv_files import read_plays_csv
from lastfive.sources.schemas import PLAY_KEY
from lastfive.workspace import new_folder


def csv_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export plays to CSV and read them back using a '.csv' glob and schema inference."""
    export_dir = new_folder(spark, "plays-csv")
    options = Inputs(spark, data_dir).export_plays_csv(export_dir)
    return read_plays_csv(
        spark, export_dir, pattern="part-*.csv", infer_types=True, **options
    )


def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export plays to CSV and read the directory back with an explicit schema."""
    export_dir = new_folder(spark, "plays-csv")
    return read_plays_csv(
        spark, export_dir, **Inputs(spark, data_dir).export_plays_csv(export_dir)
    )


def season_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's week and the season phase derived from it."""
    plays_with_phase = situations.with_season_type(Inputs(spark, data_dir).plays)
    return plays_with_phase.select(*PLAY_KEY, "week_of_season", "season_type")


def late_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays from the fourth quarter and overtime."""
    return situations.late_plays(Inputs(spark, data_dir).plays).select(
        *PLAY_KEY, "period"
    )


def clock_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's raw clock string and parsed seconds, or -1 if it cannot be parsed."""
    parsed_plays = situations.with_clock_and_margin(Inputs(spark, data_dir).plays)
    return parsed_plays.select(*PLAY_KEY, "pctimestring", "seconds_remaining")


def margin_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's raw margin string and its parsed numeric value."""
    parsed_plays = situations.with_clock_and_margin(Inputs(spark, data_dir).plays)
    return parsed_plays.select(*PLAY_KEY, "scoremargin", "margin")


def close_game_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-period plays with a forward-filled margin within six points, at any clock time."""
    late_plays = situations.late_plays(Inputs(spark, data_dir).plays).select(
        *PLAY_KEY, "margin"
    )
    filled_plays = situations.with_filled_margin(
        situations.sequence_by_game(late_plays)
    )
    close_plays = filled_plays.where(situations.is_close("filled_margin"))
    return close_plays.select(*PLAY_KEY, F.col("filled_margin").alias("scoremargin"))


def final_minutes_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays from the last five minutes of late periods, regardless of margin."""
    late_plays = situations.late_plays(Inputs(spark, data_dir).plays)
    final_minutes_plays = late_plays.where(situations.is_final_minutes())
    return final_minutes_plays.select(*PLAY_KEY, "period", "seconds_remaining")


def description_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two descriptions used by the text rules, with nulls replaced by empty strings."""
    plays = classify.with_description_defaults(Inputs(spark, data_dir).plays)
    return plays.select(*PLAY_KEY, *DESCRIPTION_COLUMNS)


def last_ten_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plays with between 0:10 and 0:01 remaining in the period."""
    clocks = clock_seconds(spark, data_dir).drop("pctimestring")
    return clocks.withColumn("last_ten", in_last_ten(F.col("seconds_remaining")))


def assist_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as assists, with the credited player."""
    return _filter_labels_by_family(spark, data_dir, "assists")


def steal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as steals, with the credited player."""
    return _filter_labels_by_family(spark, data_dir, "steals")


def block_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as blocks, with the credited player."""
    return _filter_labels_by_family(spark, data_dir, "blocks")


def turnover_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as turnovers, with the player charged."""
    return _filter_labels_by_family(spark, data_dir, "turnovers")


def rebound_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as rebounds, with the credited player."""
    return _filter_labels_by_family(spark, data_dir, "rebounds")


def three_point_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as made or missed three-pointers, with the shooter."""
    return _filter_labels_by_family(spark, data_dir, "threes")


def two_point_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as made or missed two-pointers, with the shooter."""
    return _filter_labels_by_family(spark, data_dir, "twos")


def free_throw_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch plays labelled as made or missed free throws, with the shooter."""
    return _filter_labels_by_family(spark, data_dir, "free_throws")


def explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clutch play and label."""
    classified_plays = classify.classify(Inputs(spark, data_dir).clutch_plays())
    return classify.explode_labels(classified_plays).select(*PLAY_KEY, "event_type")


def label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and count of each label that occurs in clutch time."""
    labels = Inputs(spark, data_dir).weighted_labels()
    grouped_labels = labels.groupBy(
        "event_type", milli_as_wins("weight_milli").alias("ewpa")
    )
    return grouped_labels.agg(F.count("*").alias("label_count"))


def role_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clutch play and label, with a credit column per participant slot."""
    credit_cols = (
        ledger.slot_credit(slot).alias(f"player{slot}_ewpa") for slot in PLAYER_SLOTS
    )
    return (
        Inputs(spark, data_dir)
        .weighted_labels()
        .select(*PLAY_KEY, "event_type", *credit_cols)
    )


def player_phase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit totals per player and season phase, before phase weighting."""
    return leaderboards.phase_scores(Inputs(spark, data_dir).phase_totals()).drop(
        "adjusted_ewpa"
    )


def named_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unranked overall scores for players with a non-null name."""
    totals = leaderboards.overall_totals(Inputs(spark, data_dir).credits())
    score = units_as_wins("score_units").alias("total_clutchscore")
    return totals.select(*leaderboards.PLAYER, score)


def player_drilldown_head(
    spark: SparkSession, data_dir: str, player_name: str = FEATURED_PLAYER
) -> DataFrame:
    """Return the first 100 rows of a player's drill-down, in play order."""
    clutch_plays = Inputs(spark, data_dir).clutch_plays()
    return ledger.drilldown_head(ledger.player_drilldown(clutch_plays, player_name))


def _filter_labels_by_family(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    labels = ledger.attribute(Inputs(spark, data_dir).weighted_labels())
    family_labels = labels.where(label_trait("family") == family)
    return family_labels.select(*PLAY_KEY, "event_type", *leaderboards.PLAYER)
