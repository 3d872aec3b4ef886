"""Play type codes (`eventmsgtype` values) used by the jobs."""

MADE_SHOT = 1
MISSED_SHOT = 2
FREE_THROW = 3
REBOUND = 4
TURNOVER = 5
FOUL = 6
SUBSTITUTION = 8
TIMEOUT = 9
PERIOD_END = 13
