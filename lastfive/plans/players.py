"""Jobs that aggregate clutch scores by season, week, team, game and play type."""

from pyspark.sql import DataFrame, SparkSession

from lastfive.plans.inputs import Inputs
from lastfive.players import form, standings, summaries, transfers
from lastfive.workspace import new_folder, store


def registered_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score per id, with its official name and id type."""
    inputs = Inputs(spark, data_dir)
    players = inputs.table("players")
    teams = inputs.table("teams")
    return standings.registered_scores(inputs.credits(), players, teams)


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clutch players per season and phase."""
    inputs = Inputs(spark, data_dir)
    return standings.season_leaderboards(
        inputs.credits(), inputs.games, inputs.table("players")
    )


def weekly_score_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-to-date top ten at the end of each week."""
    inputs = Inputs(spark, data_dir)
    return standings.weekly_race(
        inputs.credits(), inputs.games, inputs.table("players")
    )


def team_clutch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clutch credits by league, team and phase, with subtotals."""
    inputs = Inputs(spark, data_dir)
    rosters = inputs.table("game_rosters")
    teams = inputs.table("teams")
    return standings.team_rollup(inputs.credits(), rosters, teams)


def player_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each player's clutch score by play label."""
    return standings.label_profile(Inputs(spark, data_dir).credits())


def player_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's clutch score per game, ranked within the game."""
    return form.ranked_game_scores(Inputs(spark, data_dir).game_totals())


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling mean, cumulative career total and drawdown after each game."""
    return form.rolling_form(Inputs(spark, data_dir).game_totals())


def position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season score percentile within their position."""
    inputs = Inputs(spark, data_dir)
    return form.position_percentiles(inputs.game_totals(), inputs.table("players"))


def clutch_season_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of players' clutch scores between consecutive seasons."""
    return form.season_persistence(Inputs(spark, data_dir).game_totals())


def shrunk_clutch_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's clutch score per game, shrinking small samples towards the mean."""
    return form.shrunk_ratings(Inputs(spark, data_dir).game_totals())


def approx_clutch_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of clutch participants and games by merging persisted sketches."""
    inputs = Inputs(spark, data_dir)
    sketches = summaries.participation_sketches(inputs.clutch_plays(), inputs.games)
    return summaries.participation(store(sketches, new_folder(spark, "participation")))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of per-game clutch scores for each season."""
    return summaries.score_quantiles(Inputs(spark, data_dir).game_totals())


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's successive team tenures and the clutch score earned in each."""
    inputs = Inputs(spark, data_dir)
    return transfers.team_spells(
        inputs.table("game_rosters"), inputs.games, inputs.credits()
    )
