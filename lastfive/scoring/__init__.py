"""Clutch scoring pipeline: play filtering, classification, credit attribution and leaderboards."""
