"""Detect, measure and repair data quality issues in play-by-play records."""
