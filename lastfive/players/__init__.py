"""Standings, form and summaries from clutch credits joined to the schedule and dimension tables."""
