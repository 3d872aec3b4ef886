"""Test the rules that classify play descriptions. All descriptions are synthetic."""

import pytest

from lastfive import Keywords, Phase, Rules
from lastfive.scoring.classify import classify

SCHEMA = (
    "homedescription string, visitordescription string, seconds_remaining int, scoremargin int, "
    "eventmsgtype int, eventmsgactiontype int, player1_name string, player2_name string, "
    "player3_name string"
)


def make_play_row(
    home, visitor=None, seconds=60, margin=1, code=1, action=1, name="Ames"
):
    return home, visitor, seconds, margin, code, action, name, None, None


def get_labels_by_play(spark, plays, rules):
    classified = classify(spark.createDataFrame(list(plays), SCHEMA), rules).collect()
    return dict(zip(plays, ("; ".join(row.event_types) for row in classified)))


def test_default_rules(spark):
    cases = {
        make_play_row(
            "3pt jump shot (1 ast)", seconds=11, margin=0
        ): "Assist; Made 3-Point Shot",
        make_play_row("3PT (1 AST)", seconds=10, margin=-3): (
            "Assist (Last 10 Seconds); Made 3-Point Shot (Clutch Margin)"
        ),
        make_play_row(
            "3PT", seconds=1, margin=-4
        ): "Made 3-Point Shot (Last 10 Seconds)",
        make_play_row("3PT", seconds=0, margin=0): "Made 3-Point Shot",
        make_play_row(
            "3PT", seconds=5, margin=None
        ): "Made 3-Point Shot (Last 10 Seconds)",
        make_play_row(
            None, "3PT", seconds=5, margin=2
        ): "Made 3-Point Shot (Last 10 Seconds)",
        make_play_row(
            "MISS 3PT", seconds=5, margin=3
        ): "Missed 3-Point Shot (Clutch Margin)",
        make_play_row("MISS 3PT", seconds=5, margin=4): "Missed 3-Point Shot",
        make_play_row(
            None, "Layup", seconds=5, margin=-2
        ): "Made 2-Point Shot (Clutch Margin)",
        make_play_row(
            "Dunk", seconds=5, margin=-3
        ): "Made 2-Point Shot (Last 10 Seconds)",
        make_play_row("MISS Layup", "BLOCK", seconds=5, margin=2): (
            "BLOCK (Last 10 Seconds); Missed 2-Point Shot (Clutch Margin)"
        ),
        make_play_row("MISS Layup", seconds=5, margin=3): "Missed 2-Point Shot",
        make_play_row("Free Throw", action=None): "Made Free Throw",
        make_play_row(
            "MISS Free Throw", seconds=5
        ): "Missed Free Throw (Last 10 Seconds)",
        make_play_row("Bad Pass Turnover", "STEAL"): "STEAL; Turnover",
        make_play_row("REBOUND", seconds=5): "Rebound (Last 10 Seconds)",
        make_play_row("Team Rebound", name=None): "Other",
        make_play_row("Dunk", action=None): "Other",
        make_play_row("Dunk (1 AST)", code=None): "Other",
        make_play_row("Free ", "Throw"): "Other",
        make_play_row(None): "Other",
    }
    assert get_labels_by_play(spark, cases, Rules()) == cases


def test_incidental_substring_matches_are_preserved(spark):
    cases = {
        make_play_row("Easton REBOUND"): "Assist; Rebound",
        make_play_row("Turnover: Shot Clock"): "Turnover; Made 2-Point Shot",
        make_play_row("Blocking Foul"): "BLOCK",
        make_play_row("Mißler Dunk"): "Missed 2-Point Shot",
    }
    assert get_labels_by_play(spark, cases, Rules()) == cases


def test_visitor_fix_uses_shooting_team_margin(spark):
    cases = {
        make_play_row(
            None, "3PT", seconds=5, margin=2
        ): "Made 3-Point Shot (Clutch Margin)",
        make_play_row(
            "", "Layup", seconds=5, margin=-2
        ): "Made 2-Point Shot (Last 10 Seconds)",
        make_play_row(
            "Layup", seconds=5, margin=-2
        ): "Made 2-Point Shot (Clutch Margin)",
    }
    assert get_labels_by_play(spark, cases, Rules(fix_visitor_side=True)) == cases


def test_custom_keywords(spark):
    rules = Rules(keywords=Keywords(two=("jumper",), assist=(" AST)",), block=()))
    cases = {
        make_play_row("Easton Fadeaway Jumper"): "Made 2-Point Shot",
        make_play_row("Jumper (Bell 2 AST)", "BLOCK"): "Assist; Made 2-Point Shot",
    }
    assert get_labels_by_play(spark, cases, rules) == cases


@pytest.mark.parametrize(
    "fine", [{"weights": {"Assist": 0.5}}, {"phases": (Phase("A", 1, 9, 1.5),)}]
)
def test_rejects_weights_that_cannot_be_summed_exactly(fine):
    with pytest.raises(ValueError, match="whole"):
        Rules(**fine)
