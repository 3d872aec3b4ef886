"""Test iterative and approximate jobs against dense or exact reference implementations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastfive.models import ratings, styles, uncertainty
from lastfive.models.styles import STATS
from lastfive.plans import models, players
from lastfive.plans.statements import statement
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["league_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, name, clause=""):
    with connect_duckdb(data_dir) as connection:
        sql = f"SELECT * FROM ({statement(name)}) {clause}"
        return connection.sql(sql).to_arrow_table().to_pandas()


def to_indexed_pandas(df, key="player_id"):
    return df.toPandas().set_index(key).sort_index()


def test_pagerank(spark, data_dir):
    pairs = run_reference_query(data_dir, "assist_pairs")
    ids, (passers, scorers) = np.unique(
        [pairs.passer_id, pairs.scorer_id], return_inverse=True
    )
    transition = np.zeros((len(ids), len(ids)))
    transition[passers, scorers] = pairs.share_of_scorer
    transition[:, transition.sum(axis=0) == 0] = 1 / len(ids)
    expected = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition, np.full(len(ids), 0.15 / len(ids))
    )

    actual = to_indexed_pandas(models.assist_pagerank(spark, data_dir))
    assert list(actual.index) == list(ids)
    assert list(actual.assists_given) == list(
        np.bincount(passers, pairs.assists, len(ids))
    )
    assert list(actual.playmaker_score) == pytest.approx(expected, rel=1e-3)


def fit_strengths_newton(winners, losers):
    ids, (winners, losers) = np.unique([winners, losers], return_inverse=True)
    identity = np.eye(len(ids))
    design = np.vstack([identity[winners] - identity[losers], identity, -identity])
    log_strengths = np.zeros(len(ids))
    for _ in range(50):
        p_loss = 1 / (1 + np.exp(design @ log_strengths))
        log_strengths += np.linalg.solve(
            (design.T * p_loss * (1 - p_loss)) @ design, design.T @ p_loss
        )
    return dict(zip(ids, np.exp(log_strengths)))


def test_team_strengths(spark, league_dir):
    games = run_reference_query(
        league_dir, "clutch_plays", "JOIN games USING (game_id) WHERE home_won NOTNULL"
    )
    games = games.drop_duplicates("game_id")
    team_ids = [games.home_team_id, games.visitor_team_id]
    expected = fit_strengths_newton(*np.where(games.home_won, team_ids, team_ids[::-1]))
    actual = to_indexed_pandas(
        models.team_strength_ratings(spark, league_dir), "team_id"
    )
    assert actual.strength.to_dict() == pytest.approx(expected, rel=1e-3)
    assert (actual.game_count.sum(), actual.wins.sum()) == (2 * len(games), len(games))


def test_team_strengths_with_unbeaten_teams_and_unbalanced_schedules(spark):
    results = (
        [(1, 2)] * 400 + [(2, 3)] * 30 + [(3, 4), (5, 6), (6, 5), (1, 7)] + [(8, 1)] * 2
    )
    games = spark.createDataFrame(
        [(*result, True) for result in results] + [(1, 1, True), (1, 9, None)],
        "home_team_id long, visitor_team_id long, home_won boolean",
    )
    actual = to_indexed_pandas(
        ratings.team_strengths(games), "team_id"
    ).strength.to_dict()
    assert actual == pytest.approx(fit_strengths_newton(*zip(*results)), rel=1e-3)


def test_adjusted_plus_minus(spark, data_dir):
    stints = run_reference_query(
        data_dir, "lineup_stints", "WHERE is_complete AND seconds > 0"
    )
    on_court_ids = np.array(
        list((stints.home_lineup + "," + stints.visitor_lineup).str.split(",")), int
    )
    ids, player_indices = np.unique(on_court_ids, return_inverse=True)
    design = np.zeros((len(stints), len(ids)))
    np.add.at(
        design, (np.arange(len(stints))[:, None], player_indices), [1] * 5 + [-1] * 5
    )
    normal_matrix = (design.T * stints.seconds.to_numpy()) @ design + 30_000 * np.eye(
        len(ids)
    )
    effects = np.linalg.solve(normal_matrix, design.T @ (2880 * stints.net_points))

    actual = to_indexed_pandas(models.adjusted_plus_minus(spark, data_dir))
    assert list(actual.index) == list(ids)
    assert list(actual.stint_count) == list(np.bincount(player_indices.ravel()))
    assert list(actual.rating) == pytest.approx(100 + effects, rel=1e-4)


def compute_standardised_profiles(data_dir):
    per_player = run_reference_query(data_dir, "player_box_scores").groupby("player_id")
    game_counts = per_player.game_id.nunique()
    means = per_player[list(STATS)].sum().div(game_counts, axis=0)[game_counts >= 3]
    return (means - means.mean()) / means.std(ddof=0)


def test_similar_players(spark, league_dir):
    vectors = compute_standardised_profiles(league_dir).to_numpy()
    distances = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))[:, 1:6]
    actual = [
        row[3] for row in collect_sorted_rows(models.similar_players(spark, league_dir))
    ]
    assert actual == pytest.approx(distances.ravel())


def test_archetypes(spark, league_dir):
    profiles = compute_standardised_profiles(league_dir)
    actual = to_indexed_pandas(models.player_archetypes(spark, league_dir))
    centroids = profiles.groupby(actual.archetype).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(actual.archetype.unique()) == [1, 2, 3, 4, 5, 6]
    assert list(actual.distance) == pytest.approx(
        distances[range(len(actual)), actual.archetype - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == actual.archetype) >= 0.95
    assert (actual.distance**2).sum() <= 0.55 * (profiles**2).sum().sum()


def test_players_with_equal_profiles_share_one_archetype(spark, tmp_path):
    box_scores = spark.range(12).select(
        (F.col("id") % 4).alias("player_id"),
        F.col("id").alias("game_id"),
        *(F.lit(1).alias(stat) for stat in STATS),
    )
    actual = styles.archetypes(styles.build_profiles(box_scores), str(tmp_path))
    assert collect_sorted_rows(actual) == [(player, 3, 1, 0.0) for player in range(4)]
    assert spark.read.parquet(str(tmp_path / "centres")).first().centre == [0.0] * len(
        STATS
    )
    assert spark.read.parquet(str(tmp_path / "scaling")).first().points == (1.0, 0.0)


def test_participation_counts(spark, data_dir):
    clutch_rows = run_reference_query(
        data_dir, "clutch_rows", "JOIN games USING (game_id)"
    )
    actual = players.approx_clutch_participation(spark, data_dir).collect()
    group_keys = {"phase": ["season", "season_type"], "season": ["season"], "all": []}
    assert (
        len(actual)
        == clutch_rows.groupby(group_keys["phase"]).ngroups
        + clutch_rows.season.nunique()
        + 1
    )
    for row in actual:
        group = clutch_rows
        for column in group_keys[row.grain]:
            group = group[group[column] == row[column]]
        ids = set(group[["player1_id", "player2_id", "player3_id"]].stack()) - {0}
        assert row.row_count == len(group)
        assert row.approx_participants == pytest.approx(len(ids), rel=0.05, abs=2)
        assert row.approx_games == pytest.approx(
            group.game_id.nunique(), rel=0.05, abs=2
        )


def test_score_quantiles(spark, data_dir):
    games = run_reference_query(data_dir, "player_game_scores")
    actual = players.approx_score_quantiles(spark, data_dir).collect()
    assert len(actual) == 7 * games.season.nunique()
    for season, percentile, row_count, score in actual:
        scores = games.game_score[games.season == season]
        assert row_count == len(scores) and score in set(scores)
        assert 100 * (scores < score).mean() <= percentile + 0.5
        assert 100 * (scores <= score).mean() >= percentile - 0.5


def test_bootstrap_intervals(spark):
    scores_by_player = {
        -1: [220, -140, 900],
        2: [5, 5, 5],
        3: [0, 0, 0, 10, 450, -300],
        4: [1, 2],
    }
    scores_by_player[5] = [0, 1_000] * 20_000
    rows = [
        (player, score)
        for player, scores in scores_by_player.items()
        for score in scores
    ]
    totals = spark.createDataFrame(rows, "player_id long, score_units long")
    actual = to_indexed_pandas(uncertainty.bootstrap_intervals(totals))
    assert list(actual.index) == [-1, 2, 3, 5]
    assert actual.equals(
        to_indexed_pandas(uncertainty.bootstrap_intervals(totals.repartition(3)))
    )

    for player in (-1, 2, 3):
        resamples = itertools.product(
            scores_by_player[player], repeat=len(scores_by_player[player])
        )
        means = np.mean(list(resamples), axis=1) / 10_000
        bounds = np.quantile(means, [0.02, 0.08, 0.92, 0.98], method="inverted_cdf")
        assert bounds[0] <= actual.low_score[player] <= bounds[1]
        assert bounds[2] <= actual.high_score[player] <= bounds[3]
    standard_error = 0.05 / math.sqrt(len(scores_by_player[5]))
    assert (actual.high_score[5] - 0.05) / standard_error == pytest.approx(
        1.645, abs=0.24
    )


def hypergeometric_tail(clutch_shots, clutch_made, other_shots, other_made):
    def log_choose(n, k):
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    shots = clutch_shots + other_shots
    makes = clutch_made + other_made
    log_total = log_choose(shots, clutch_shots)
    return sum(
        math.exp(
            log_choose(makes, k)
            + log_choose(shots - makes, clutch_shots - k)
            - log_total
        )
        for k in range(clutch_made, min(clutch_shots, makes) + 1)
    )


def test_shooting_significance_across_sample_sizes(spark):
    records = [
        (1, 1, 1, 0),
        (1, 0, 1, 1),
        (5, 5, 9, 9),
        (40, 27, 500, 210),
        (3, 1, 9_000_000, 2),
        (30_000, 15_100, 900_000, 450_000),
        (200_000, 90_150, 9_000_000, 4_050_000),
        (200_000, 199_000, 9_000_000, 4_050_000),
    ]
    splits = spark.createDataFrame(
        [
            (player, *record)
            for player, record in enumerate([*records, (0, 0, 3, 1), (3, 1, 0, 0)])
        ],
        "player_id long, clutch_shots long, clutch_made long, other_shots long, other_made long",
    )
    actual = list(to_indexed_pandas(uncertainty.shooting_significance(splits)).p_value)
    assert actual == pytest.approx(
        [hypergeometric_tail(*record) for record in records], abs=1e-6
    )
    assert actual[1] == 1
