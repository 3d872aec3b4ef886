"""Data quality jobs that audit and repair the recorded plays."""

from pyspark.sql import DataFrame, SparkSession

from lastfive.operators.partitions import partitions_for, sized_shuffles
from lastfive.plans.inputs import Inputs
from lastfive.quality import audits
from lastfive.quality.lineup_repair import repair_lineups
from lastfive.quality.participants import recover_participants
from lastfive.quality.sequence_repair import repair_sequences, apply_repairs
from lastfive.scoring import leaderboards, ledger
from lastfive.scoring.classify import classify
from lastfive.scoring.situations import is_final_minutes, is_late_period
from lastfive.sources.schemas import PLAY_COLUMNS
from lastfive.workspace import checkpoint


def play_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues per game that silently drop or distort plays in scoring."""
    inputs = Inputs(spark, data_dir)
    return audits.play_quality(inputs.plays, inputs.games)


def label_code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the credit from labels that do not match the play's type code."""
    return audits.label_code_agreement(Inputs(spark, data_dir).weighted_labels())


def chance_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each player's score from labels that do not match the play's type code."""
    return audits.chance_match_scores(Inputs(spark, data_dir).credits())


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a player's leaderboard entry, and names shared by players."""
    return audits.name_variants(Inputs(spark, data_dir).plays)


def margin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays whose recorded margin does not reconcile with the points scored before it."""
    inputs = Inputs(spark, data_dir)
    return audits.margin_reconciliation(inputs.plays, inputs.games)


def approx_unlabelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in unlabelled clutch ball plays as candidates for new keywords."""
    return audits.unlabelled_words(classify(Inputs(spark, data_dir).clutch_plays()))


def play_sequence_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's corrected position in its game, with its repaired clock and margin."""
    inputs = Inputs(spark, data_dir)
    return repair_sequences(inputs.plays, inputs.games)


def repaired_clutch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phase scores after deduplicating plays and repairing order, clocks and margins."""
    inputs = Inputs(spark, data_dir)
    # Every repaired play has its own margin, so earlier plays are not needed for a forward fill.
    late_repairs = play_sequence_repair(spark, data_dir).where(
        is_late_period() & is_final_minutes()
    )
    with sized_shuffles(spark, partitions_for(inputs.plays, inputs.plays.count())):
        repaired_df = checkpoint(
            apply_repairs(inputs.plays.select(*PLAY_COLUMNS), late_repairs)
        )
    return leaderboards.phase_scores(
        leaderboards.phase_totals(ledger.player_credits(repaired_df))
    )


def lineup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' five-player lineups per stint, inferred where the data is incomplete."""
    inputs = Inputs(spark, data_dir)
    return repair_lineups(inputs.plays, inputs.games, inputs.table("game_rosters"))


def participant_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing participant ids and names from the same game, with the credit affected."""
    inputs = Inputs(spark, data_dir)
    return recover_participants(inputs.plays, inputs.table("players"))
