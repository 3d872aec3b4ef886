"""Game-level analytics: the timeline and the runs, possessions, shots and lineups derived from it.

Unlike the standard scores, everything in this package deduplicates plays.
"""
