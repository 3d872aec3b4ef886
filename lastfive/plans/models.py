"""Jobs that fit ratings, estimate uncertainty and train models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.games import box_scores, flow, shots
from lastfive.models import (
    forecast,
    networks,
    play_type_model,
    ratings,
    shot_model,
    styles,
    uncertainty,
    win_model,
    win_probability,
)
from lastfive.models.logistic import hold_out_latest_season
from lastfive.plans.inputs import Inputs
from lastfive.sources.schemas import PLAY_KEY
from lastfive.workspace import checkpoint, new_folder


def assist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playmakers by PageRank in the assist network."""
    return networks.assist_pagerank(shots.assist_network(Inputs(spark, data_dir).plays))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return networks.teammate_groups(Inputs(spark, data_dir).table("game_rosters"))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit opponent-adjusted team ratings on games that reached clutch time."""
    inputs = Inputs(spark, data_dir)
    return ratings.team_strengths(
        inputs.games.join(flow.close_games(inputs.plays), "game_id")
    )


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's plus-minus, adjusted for teammates and opponents on court."""
    return ratings.adjusted_plus_minus(Inputs(spark, data_dir).stints())


def bootstrap_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each player's mean clutch score per game."""
    return uncertainty.bootstrap_intervals(Inputs(spark, data_dir).game_totals())


def clutch_shooting_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each player's clutch shooting split for statistical significance."""
    attempts = shots.shot_details(Inputs(spark, data_dir).plays)
    return uncertainty.shooting_significance(shots.shooting_splits(attempts))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by box score similarity."""
    return styles.similar_players(_profiles(spark, data_dir))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six playing styles."""
    return styles.archetypes(
        _profiles(spark, data_dir), new_folder(spark, "archetypes")
    )


def endgame_win_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate home win probability over the last five minutes from margin transitions."""
    return win_probability.endgame_chain(Inputs(spark, data_dir).plays)


def win_probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win rate for each late-game state."""
    return win_probability.build_win_probability_table(_late_states(spark, data_dir))


def player_win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by empirical win probability added (WPA)."""
    return win_probability.probability_added(
        win_probability.win_probability_swings(_late_states(spark, data_dir))
    )


def empirical_label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each label's weight estimated from game outcomes with its manually set weight."""
    swings = win_probability.win_probability_swings(_late_states(spark, data_dir))
    return win_probability.measured_label_weights(
        swings, Inputs(spark, data_dir).weighted_labels()
    )


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict late-game home win probability for the latest season."""
    labelled_states = _late_states(spark, data_dir).where(F.col("home_won").isNotNull())
    train_df, test_df = hold_out_latest_season(labelled_states)
    model_path = new_folder(spark, "win-model")
    win_model.train(train_df, model_path)
    return win_model.predict(test_df, model_path).select(
        *PLAY_KEY, "seconds_remaining", "margin_after", "home_won", "win_probability"
    )


def shot_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict each shot's make probability for the latest season."""
    inputs = Inputs(spark, data_dir)
    attempts = shots.shot_details(inputs.plays, "eventmsgactiontype")
    seasons = inputs.games.select("game_id", "season")
    train_df, test_df = hold_out_latest_season(attempts.join(seasons, "game_id"))
    model_path = new_folder(spark, "shot-model")
    shot_model.train(train_df, model_path)
    return shot_model.predict(test_df, model_path).select(
        *PLAY_KEY, "player_id", "is_clutch", "made", "make_probability"
    )


def clutch_shot_making(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's clutch points above an average shooter's, given shot difficulty."""
    attempts = checkpoint(
        shots.shot_details(Inputs(spark, data_dir).plays, "eventmsgactiontype")
    )
    model_path = new_folder(spark, "shot-model")
    shot_model.train_difficulty(attempts.where(~F.col("is_clutch")), model_path)
    return shot_model.shot_making(attempts.where("is_clutch"), model_path)


def play_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict type codes from text for plays with no code and for a 20% holdout of the games."""
    plays = Inputs(spark, data_dir).plays.select(
        *PLAY_KEY, "eventmsgtype", *play_type_model.TEXTS
    )
    is_holdout = F.col("game_id") % 5 == 0
    inference_df = plays.where(is_holdout | F.col("eventmsgtype").isNull()).distinct()
    model_path = new_folder(spark, "play-type-model")
    if play_type_model.train(plays.where(~is_holdout).distinct(), model_path):
        predictions = play_type_model.predict(inference_df, model_path)
    else:
        predictions = inference_df.withColumn("predicted_type", F.lit(None).cast("int"))
    return predictions.select(*PLAY_KEY, "eventmsgtype", "predicted_type")


def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active player's clutch score per game for next season."""
    game_totals = Inputs(spark, data_dir).game_totals()
    return forecast.next_season_forecast(
        game_totals, new_folder(spark, "forecast-line")
    )


def _profiles(spark: SparkSession, data_dir: str) -> styles.Profiles:
    inputs = Inputs(spark, data_dir)
    return styles.build_profiles(
        box_scores.player_box_scores(inputs.plays, inputs.table("players"))
    )


def _late_states(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return win_probability.late_states(inputs.plays, inputs.games)
