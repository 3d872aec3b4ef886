"""Evaluate trained models on held-out games."""

from datetime import date

import numpy as np
import pytest

from lastfive.plans import models
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_archive import generate_edge_case_tables, write_tables


def error_ratio(predicted, outcomes):
    """Return the mean squared error relative to that of the best constant prediction."""
    outcomes = outcomes.astype(float)
    return np.mean((predicted - outcomes) ** 2) / outcomes.var(ddof=0)


def test_win_probability(spark, league_dir):
    held_out = models.win_probability_model(spark, league_dir).toPandas()
    assert held_out.win_probability.between(0, 1).all()
    assert error_ratio(held_out.win_probability, held_out.home_won) <= 0.85


def test_shot_difficulty(spark, league_dir):
    held_out = models.shot_make_model(spark, league_dir).toPandas()
    assert held_out.make_probability.between(0, 1).all()
    assert error_ratio(held_out.make_probability, held_out.made) <= 0.975


def test_shot_making_adjusts_for_difficulty(spark, tmp_path):
    # Synthetic data: outside clutch time, 90% of dunks and 30% of three-pointers are made.
    dunk = (7, "Ames 1' Dunk")
    three = (1, "Bell 25' 3PT Jump Shot")
    non_clutch = [(1, 3, dunk, n % 10 < 9) for n in range(500)]
    non_clutch += [(1, 3, three, n % 10 < 3) for n in range(500)]
    clutch = (
        [(4, 1, dunk, True)] * 3 + [(4, 2, three, True)] * 2 + [(4, None, three, False)]
    )
    plays = [
        {
            "game_id": 1,
            "eventnum": eventnum,
            "period": period,
            "pctimestring": "1:00",
            "scoremargin": "TIE",
            "eventmsgtype": 1 if made else 2,
            "eventmsgactiontype": action,
            "homedescription": description,
            "player1_id": player_id,
        }
        for eventnum, (period, player_id, (action, description), made) in enumerate(
            non_clutch + clutch
        )
    ]
    actual = models.clutch_shot_making(
        spark, write_tables(tmp_path, {"plays": plays + plays[-3:]})
    )
    dunker, shooter = collect_sorted_rows(actual)
    assert dunker == pytest.approx((1, 3, 6, 5.4, 0.6, 0.58), abs=0.05)
    assert shooter == pytest.approx((2, 2, 6, 1.8, 4.2, 2.16), abs=0.05)


def test_play_type_classifier(spark, league_dir):
    predicted = models.play_type_classifier(spark, league_dir).toPandas()
    labelled = predicted.dropna(subset="eventmsgtype")
    assert predicted.predicted_type.notna().all() and len(labelled) < len(predicted)
    assert (labelled.game_id % 5 == 0).all()
    assert (labelled.predicted_type == labelled.eventmsgtype).mean() >= 0.97


@pytest.mark.parametrize(("training_code", "predicted"), [(-7, -7), (None, None)])
def test_play_type_classifier_with_one_or_zero_classes(
    spark, tmp_path, training_code, predicted
):
    plays = [
        {"game_id": 1, "eventnum": 1, "eventmsgtype": training_code},
        {"game_id": 5, "eventnum": 1, "eventmsgtype": 1, "homedescription": "Dunk"},
    ]
    actual = models.play_type_classifier(
        spark, write_tables(tmp_path, {"plays": plays})
    )
    assert collect_sorted_rows(actual)[-1] == (5, 1, 1, predicted)


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    for game in tables["games"]:
        if game["season"] == 2024 and game["home_won"] is not None:
            game["home_won"] = not game["home_won"]
    flipped, original = (
        collect_sorted_rows(
            models.win_probability_model(spark, data_dir).drop("home_won")
        )
        for data_dir in (write_tables(tmp_path, tables), odd_dir)
    )
    assert original
    assert_same_rows(flipped, original)


@pytest.mark.parametrize("job", [models.win_probability_model, models.shot_make_model])
def test_probability_defaults_to_half_without_training_seasons(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    for game in tables["games"]:
        game.update(season=2024, game_date=date(2024, 11, 3))
    assert {
        row[-1]
        for row in collect_sorted_rows(job(spark, write_tables(tmp_path, tables)))
    } == {0.5}
