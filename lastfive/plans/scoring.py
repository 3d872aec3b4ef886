"""Scoring jobs: leaderboards, the underlying credit ledger and intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.functions.weights import milli_as_wins, units_as_wins
from lastfive.plans.inputs import FEATURED_PLAYER, Inputs
from lastfive.scoring import (
    classify,
    leaderboards,
    ledger,
    reports,
    situations,
    what_if,
)
from lastfive.sources import csv_files
from lastfive.sources.schemas import PLAY_KEY
from lastfive.workspace import new_folder, scratch_folder, store


def clutch_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: score a CSV export of the plays and return the top 100 players overall."""
    with scratch_folder(spark, "plays-csv") as csv_dir:
        read_options = Inputs(spark, data_dir).export_plays_csv(csv_dir)
        return reports.run_leaderboard(spark, csv_dir, **read_options)


def clutch_report_run(
    spark: SparkSession, data_dir: str, player_name: str = FEATURED_PLAYER
) -> DataFrame:
    """Build a player drill-down and both leaderboards in one run on a CSV export of the plays."""
    with scratch_folder(spark, "plays-csv") as csv_dir:
        read_options = Inputs(spark, data_dir).export_plays_csv(csv_dir)
        return reports.run_reports(
            spark, csv_dir, player_name, **read_options
        ).stacked()


def top_overall_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players overall, scored directly from the plays table."""
    return leaderboards.overall_leaderboard(Inputs(spark, data_dir).credits())


def clutch_phase_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten single-phase scores, weighted by season phase importance."""
    return leaderboards.phase_leaderboard(Inputs(spark, data_dir).phase_totals())


def player_overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all named players by overall clutch score."""
    return leaderboards.overall_ranking(Inputs(spark, data_dir).phase_totals())


def clutch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's raw and weighted clutch score per season phase."""
    return leaderboards.phase_scores(Inputs(spark, data_dir).phase_totals())


def clutch_scores_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the phase scores as CSV, overwrite the export, and read back the result."""
    scores = store(clutch_scores(spark, data_dir))
    output_dir = new_folder(spark, "scores-csv")
    csv_files.write_scores_csv(scores, output_dir)
    csv_files.write_scores_csv(scores, output_dir)
    return csv_files.read_scores_csv(spark, output_dir)


def player_drilldown(
    spark: SparkSession, data_dir: str, player_name: str = FEATURED_PLAYER
) -> DataFrame:
    """Return all labelled clutch plays involving the given player."""
    return ledger.player_drilldown(Inputs(spark, data_dir).clutch_plays(), player_name)


def player_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero credits that count towards scores, both raw and phase-weighted."""
    credits = Inputs(spark, data_dir).credits()
    return credits.select(
        *PLAY_KEY,
        "event_type",
        "season_type",
        "player_id",
        "player_name",
        milli_as_wins("weight_milli").alias("ewpa"),
        units_as_wins("score_units").alias("adjusted_ewpa"),
    )


def credit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clutch play label for each of the play's three participants."""
    return ledger.credit_ledger(Inputs(spark, data_dir).weighted_labels())


def weighted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clutch play label with its weight and credited participant slot."""
    labels = Inputs(spark, data_dir).weighted_labels()
    ewpa = milli_as_wins("weight_milli").alias("ewpa")
    return labels.select(*PLAY_KEY, "event_type", ewpa, "credited_slot")


def classify_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clutch play's ordered list of labels, parsed from its description."""
    return classify.classify(Inputs(spark, data_dir).clutch_plays()).select(
        *PLAY_KEY,
        F.array_join("event_types", "; ").alias("event_types"),
        F.size("event_types").alias("label_count"),
    )


def shot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clutch play's field goal and free throw labels, if any."""
    classified_df = classify.classify(Inputs(spark, data_dir).clutch_plays())
    return classified_df.select(*PLAY_KEY, "shot_label", "free_throw_label")


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's keyword flags and whether it falls in a period's last ten seconds."""
    plays = situations.with_clock_and_margin(Inputs(spark, data_dir).plays)
    flagged_df = classify.with_keyword_flags(plays)
    return flagged_df.select(*PLAY_KEY, *flagged_df.drop(*plays.columns).columns)


def clutch_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays in the last five minutes of late periods with the margin within six points."""
    clutch_df = Inputs(spark, data_dir).clutch_plays()
    return clutch_df.select(
        *PLAY_KEY,
        "period",
        "season_type",
        "seconds_remaining",
        "scoremargin",
        "eventmsgtype",
        "homedescription",
        "visitordescription",
        "player1_id",
    )


def margin_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the margin across fourth-quarter and overtime plays."""
    late_plays = situations.late_plays(Inputs(spark, data_dir).plays)
    game_sequences = situations.sequence_by_game(
        late_plays.select(*PLAY_KEY, "period", "margin")
    )
    return situations.with_filled_margin(game_sequences)


def normalized_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's season phase, clock in seconds and numeric margin (not forward-filled)."""
    plays = situations.with_season_type(Inputs(spark, data_dir).plays)
    return situations.with_clock_and_margin(plays).select(
        *PLAY_KEY, "season_type", "seconds_remaining", "margin"
    )


def corrected_rules_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's standard score with the score after fixing both known rule defects."""
    plays = Inputs(spark, data_dir).plays
    return what_if.corrected_rules_scores(
        plays, fix_missed_two_weight=True, fix_visitor_side=True
    )


def weight_scheme_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and ranks under each analyst-defined weight scheme."""
    inputs = Inputs(spark, data_dir)
    return what_if.weight_scheme_scores(inputs.plays, inputs.table("weight_schemes"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and ranks under nine definitions of clutch time."""
    return what_if.threshold_sweep(Inputs(spark, data_dir).plays)
