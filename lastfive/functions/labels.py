"""Keyword rules for labeling plays.

Keywords are matched as substrings, so false positives occur: a player named Easton gets an assist
label on every play. `quality.audits.label_code_agreement` measures the impact.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastfive.functions.common import any_of, null_as_false
from lastfive.functions.events import DESCRIPTION_COLUMNS
from lastfive.rules import CLUTCH_MARGIN, LAST_TEN, STANDARD, Keywords, Rules


@cache
def keyword_flags(keywords: Keywords) -> Mapping[str, Column]:
    """Build one flag per play type by matching the two non-null descriptions case-insensitively."""
    descriptions = [F.upper(name) for name in DESCRIPTION_COLUMNS]
    combined_text = F.concat_ws("\n", *descriptions)
    return {
        "is_three": _contains_any(combined_text, keywords.three),
        "is_two": any_of(
            _contains_any(text, keywords.two) & ~_contains_any(text, keywords.three)
            for text in descriptions
        ),
        "is_miss": _contains_any(combined_text, keywords.miss),
        "is_free_throw": _contains_any(combined_text, keywords.free_throw),
        "is_rebound": _contains_any(combined_text, keywords.rebound),
        "is_turnover": _contains_any(combined_text, keywords.turnover),
        "is_assist": _contains_any(combined_text, keywords.assist),
        "is_steal": _contains_any(combined_text, keywords.steal),
        "is_block": _contains_any(combined_text, keywords.block),
    }


def in_last_ten(seconds_remaining: Column) -> Column:
    """Check whether the clock is between 0:10 and 0:01. Plays at the buzzer (0:00) are excluded."""
    return null_as_false(seconds_remaining.between(1, 10))


@cache
def label_rules(rules: Rules = STANDARD) -> Mapping[str, Column]:
    """Build each rule's label for a flagged clutch play, in output order; null if not matched."""
    suffix = F.when(F.col("last_ten"), LAST_TEN).otherwise("")
    has_player_name = F.coalesce(
        "player1_name", "player2_name", "player3_name"
    ).isNotNull()
    free_throw = F.when(F.col("is_miss"), "Missed Free Throw").otherwise(
        "Made Free Throw"
    )
    has_type_code = F.col("eventmsgtype").isNotNull()

    def build_label(condition: Column, label: Column) -> Column:
        return F.when(has_type_code & condition, F.concat(label, suffix))

    field_goal = F.when(F.col("is_three"), _field_goal_label(3, suffix, rules)).when(
        F.col("is_two"), _field_goal_label(2, suffix, rules)
    )
    return {
        "assist_label": build_label(F.col("is_assist"), F.lit("Assist")),
        "steal_label": build_label(F.col("is_steal"), F.lit("STEAL")),
        "block_label": build_label(F.col("is_block"), F.lit("BLOCK")),
        "turnover_label": build_label(
            F.col("is_turnover") & has_player_name, F.lit("Turnover")
        ),
        "rebound_label": build_label(
            F.col("is_rebound") & has_player_name, F.lit("Rebound")
        ),
        "shot_label": F.when(
            has_type_code & F.col("eventmsgactiontype").isNotNull(), field_goal
        ),
        "free_throw_label": build_label(F.col("is_free_throw"), free_throw),
    }


def base_label(label: Column) -> Column:
    """Strip the parenthesized suffix from a label."""
    return F.substring_index(label, " (", 1)


def _contains_any(text: Column, words: tuple[str, ...]) -> Column:
    return any_of(text.contains(word.upper()) for word in words)


def _field_goal_label(points: int, time_suffix: Column, rules: Rules) -> Column:
    """Label a shot. A clutch margin requires the last ten seconds and a margin within `points`."""
    margin = F.col("scoremargin")
    last_ten = F.col("last_ten")
    made = f"Made {points}-Point Shot"
    missed = f"Missed {points}-Point Shot"
    is_clutch_margin = margin.between(-points, 0)
    if rules.fix_visitor_side:
        is_visitor = F.col("homedescription") == ""
        is_clutch_margin = F.when(is_visitor, margin.between(0, points)).otherwise(
            is_clutch_margin
        )
    miss_label = F.when(
        last_ten & margin.between(-points, points), missed + CLUTCH_MARGIN
    )
    return (
        F.when(F.col("is_miss"), miss_label.otherwise(missed))
        .when(last_ten & is_clutch_margin, made + CLUTCH_MARGIN)
        .otherwise(F.concat(F.lit(made), time_suffix))
    )
