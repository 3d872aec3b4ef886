"""Jobs that analyse game flow: leads, possessions, shots and lineups."""

from pyspark.sql import DataFrame, SparkSession

from lastfive.games import box_scores, flow, lineups, shots, timeline, usage
from lastfive.games import possessions as ball
from lastfive.plans.inputs import Inputs


def play_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game state at each play: time, margin, points, side and clutch flag."""
    inputs = Inputs(spark, data_dir)
    return timeline.play_timeline(inputs.plays, inputs.games)


def game_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each game's lead changes, ties, comeback and seconds of clutch time."""
    return flow.game_flow_summary(Inputs(spark, data_dir).plays)


def go_ahead_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game-tying, go-ahead and game-winning shots in clutch time."""
    inputs = Inputs(spark, data_dir)
    return flow.go_ahead_shots(inputs.plays, inputs.games)


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unanswered runs of at least eight points, with the clutch-time portion of each."""
    inputs = Inputs(spark, data_dir)
    return flow.scoring_runs(inputs.plays, inputs.games)


def close_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record, overall and in games that reached clutch time."""
    inputs = Inputs(spark, data_dir)
    return flow.close_game_records(inputs.plays, inputs.games)


def possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each possession with its points, shots and turnovers."""
    return ball.possessions(Inputs(spark, data_dir).plays)


def team_clutch_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points scored and allowed per 100 possessions, in and out of clutch time."""
    inputs = Inputs(spark, data_dir)
    return ball.team_efficiency(ball.possessions(inputs.plays), inputs.games)


def rebound_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rebound as offensive or defensive and link it to the preceding miss."""
    return ball.rebound_split(Inputs(spark, data_dir).plays)


def after_timeout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each team's outcomes after its clutch timeouts."""
    return ball.after_timeout_outcomes(Inputs(spark, data_dir).plays)


def shot_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field goal attempt with its distance, point value and outcome."""
    return shots.shot_details(Inputs(spark, data_dir).plays)


def clutch_shooting_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's clutch and non-clutch shooting splits."""
    return shots.shooting_splits(shot_details(spark, data_dir))


def clutch_shot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest clutch streaks and make rates after a make and after a miss."""
    inputs = Inputs(spark, data_dir)
    return shots.shot_streaks(inputs.plays, inputs.games)


def assist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assists by passer and scorer, overall and in clutch time."""
    return shots.assist_pairs(Inputs(spark, data_dir).plays)


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's box score per game, split into clutch and non-clutch time."""
    inputs = Inputs(spark, data_dir)
    return box_scores.player_box_scores(inputs.plays, inputs.table("players"))


def lineup_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineup, time and points for each stint between substitutions."""
    return lineups.format_stints(Inputs(spark, data_dir).stints())


def clutch_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's time on court, plus-minus and score per 48 clutch minutes."""
    inputs = Inputs(spark, data_dir)
    return lineups.plus_minus(inputs.stints(), inputs.credits())


def closing_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's three most-used clutch lineups and their performance."""
    return lineups.closing_lineups(Inputs(spark, data_dir).stints(clutch_only=True))


def clutch_usage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of team attempts while on court, in and out of clutch time."""
    inputs = Inputs(spark, data_dir)
    return usage.usage_rates(inputs.plays, inputs.games, inputs.table("game_rosters"))
