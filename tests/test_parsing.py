"""Test boundary cases for parsing game clocks, score margins and season weeks."""

import pytest
from pyspark.sql import functions as F

from lastfive.functions import parsing
from lastfive.scoring.situations import with_clock_and_margin


def evaluate(spark, parser, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    return dict(df.select("value", parser(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_clock(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid = {
        "4:35": 275,
        "04:35:00": 275,
        " 4:35 ": 275,
        "4:5": 245,
        "23:59": 1439,
        "0:00": 0,
    }
    invalid = [
        "24:00",
        "4:75",
        "0:07.3",
        "4:35:60",
        "004:35",
        "4: 35",
        "4:35\n",
        "",
        None,
    ]
    cases = {**valid, **dict.fromkeys(invalid, -1)}
    assert evaluate(spark, parsing.clock_seconds, cases) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_margin(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid = {"TIE": 0, "+5": 5, " 5": 5, "-007": -7, "-2147483648": -(2**31)}
    valid |= {"5.0": 5, "5.": 5, " 5.9 ": 5, "-6.9": -6, ".5": 0, "-.5": 0}
    invalid = ["tie", "TIE ", "\t5", "2147483648", "- 5", "", None]
    invalid += ["5.x", "1e1", ".", "-.", "5.0.0", "5 .0", "2147483648.0"]
    cases = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, parsing.margin_value, cases) == cases


def test_maps_week_to_season_phase(spark):
    cases = {
        **dict.fromkeys([1, 24], "Regular Season"),
        **dict.fromkeys([25, 30], "Playoffs"),
        **dict.fromkeys([31, 33], "Finals"),
        **dict.fromkeys([0, 34, None], "Unknown"),
    }
    assert (
        evaluate(spark, lambda _: parsing.season_type("value"), cases, "int") == cases
    )


@pytest.mark.parametrize("clock_type", ["TIMESTAMP", "TIMESTAMP_NTZ"])
@pytest.mark.parametrize("margin", ["-5", "-5.0D", "-5.9D"])
def test_parses_clock_and_margin_from_inferred_types(spark, clock_type, margin):
    plays = spark.sql(
        f"SELECT {clock_type} '2024-01-01 04:35' PCTIMESTRING, {margin} SCOREMARGIN"
    )
    parsed = with_clock_and_margin(plays).first()
    assert (parsed.seconds_remaining, parsed.margin) == (275, -5)
