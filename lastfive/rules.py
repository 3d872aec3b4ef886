"""Scoring configuration: clutch-time thresholds, play labels and label weights.

Weights are integer thousandths of a win and phase multipliers are integer tenths. Every credit is
therefore an integer in ten-thousandths, so sums and ranks are exact regardless of partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from lastfive import play_types

LAST_TEN = " (Last 10 Seconds)"
CLUTCH_MARGIN = " (Clutch Margin)"
OTHER = "Other"
UNKNOWN_PHASE = "Unknown"
NEUTRAL_MULTIPLIER_TENTHS = 10

# The standard weight of every label, in thousandths of a win.
STANDARD_WEIGHTS = {
    "Assist": 12,
    "Assist (Last 10 Seconds)": 18,
    "STEAL": 21,
    "STEAL (Last 10 Seconds)": 42,
    "BLOCK": 11,
    "BLOCK (Last 10 Seconds)": 22,
    "Turnover": -21,
    "Turnover (Last 10 Seconds)": -42,
    "Rebound": 2,
    "Rebound (Last 10 Seconds)": 4,
    "Made 3-Point Shot": 46,
    "Made 3-Point Shot (Last 10 Seconds)": 69,
    "Made 3-Point Shot (Clutch Margin)": 100,
    "Missed 3-Point Shot": -30,
    "Missed 3-Point Shot (Clutch Margin)": -100,
    "Made 2-Point Shot": 22,
    "Made 2-Point Shot (Last 10 Seconds)": 33,
    "Made 2-Point Shot (Clutch Margin)": 60,
    "Missed 2-Point Shot": -14,
    "Missed 2-Point Shot (Clutch Margin)": 0,
    "Made Free Throw": 5,
    "Made Free Throw (Last 10 Seconds)": 10,
    "Missed Free Throw": -15,
    "Missed Free Throw (Last 10 Seconds)": -30,
}
MISSED_TWO_FIX = {"Missed 2-Point Shot (Clutch Margin)": -60}


class LabelKind(NamedTuple):
    """Label metadata: the credited participant slot, label family and expected play type."""

    slot: int
    family: str
    play_type: int


# Keyed by base label, without the suffix in parentheses. 'Other' credits no player and is omitted.
LABEL_KINDS = {
    "Made 3-Point Shot": LabelKind(1, "threes", play_types.MADE_SHOT),
    "Missed 3-Point Shot": LabelKind(1, "threes", play_types.MISSED_SHOT),
    "Made 2-Point Shot": LabelKind(1, "twos", play_types.MADE_SHOT),
    "Missed 2-Point Shot": LabelKind(1, "twos", play_types.MISSED_SHOT),
    "Made Free Throw": LabelKind(1, "free_throws", play_types.FREE_THROW),
    "Missed Free Throw": LabelKind(1, "free_throws", play_types.FREE_THROW),
    "Assist": LabelKind(2, "assists", play_types.MADE_SHOT),
    "Rebound": LabelKind(1, "rebounds", play_types.REBOUND),
    "STEAL": LabelKind(2, "steals", play_types.TURNOVER),
    "BLOCK": LabelKind(3, "blocks", play_types.MISSED_SHOT),
    "Turnover": LabelKind(1, "turnovers", play_types.TURNOVER),
}


class Phase(NamedTuple):
    """A season phase with its inclusive week range and credit multiplier."""

    name: str
    first_week: int
    last_week: int
    multiplier_tenths: int


# The standard season calendar.
STANDARD_PHASES = (
    Phase("Regular Season", 1, 24, 10),
    Phase("Playoffs", 25, 30, 15),
    Phase("Finals", 31, 33, 20),
)


@dataclass(frozen=True)
class Keywords:
    """Case-insensitive substrings that identify each kind of play. Any one match is sufficient."""

    three: tuple[str, ...] = ("3PT",)
    two: tuple[str, ...] = ("DUNK", "LAYUP", "SHOT")
    miss: tuple[str, ...] = ("MISS",)
    free_throw: tuple[str, ...] = ("FREE THROW",)
    rebound: tuple[str, ...] = ("REBOUND",)
    turnover: tuple[str, ...] = ("TURNOVER",)
    assist: tuple[str, ...] = ("AST",)
    steal: tuple[str, ...] = ("STEAL",)
    block: tuple[str, ...] = ("BLOCK",)


@dataclass(frozen=True)
class Rules:
    """A complete set of scoring rules.

    The defaults preserve two known bugs so that scores stay comparable with historical results.
    Each fix has its own flag:

    * `fix_missed_two_weight`: weight a missed two-pointer at a clutch margin -0.060 instead of 0.
    * `fix_visitor_side`: evaluate the margin for a visitor's late basket from the visiting team's
      perspective instead of the home team's.
    """

    first_period: int = 4
    max_margin: int = 6
    max_seconds: int = 300
    phases: tuple[Phase, ...] = STANDARD_PHASES
    keywords: Keywords = Keywords()
    weights: Mapping[str, int] = field(
        default_factory=STANDARD_WEIGHTS.copy, hash=False
    )
    fix_missed_two_weight: bool = False
    fix_visitor_side: bool = False

    def __post_init__(self) -> None:
        values = [
            *self.weights.values(),
            *(phase.multiplier_tenths for phase in self.phases),
        ]
        if not all(isinstance(value, int) for value in values):
            raise ValueError(
                "Weights must be whole thousandths and multipliers whole tenths"
            )

    @property
    def effective_weights(self) -> dict[str, int]:
        """The label weights in thousandths of a win, with any enabled fixes applied."""
        return {
            **self.weights,
            **(MISSED_TWO_FIX if self.fix_missed_two_weight else {}),
        }


STANDARD = Rules()
