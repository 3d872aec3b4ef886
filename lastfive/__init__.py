"""Clutch-time analytics for basketball play-by-play archives, on Apache Spark."""

from lastfive.rules import STANDARD, Keywords, Phase, Rules

__all__ = ["STANDARD", "Keywords", "Phase", "Rules"]
