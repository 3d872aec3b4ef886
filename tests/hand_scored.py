"""Synthetic play-by-play data for four partial games, with hand-computed expected scores."""

from lastfive.sources.schemas import PLAY_COLUMNS

HEADER = ",".join(PLAY_COLUMNS).upper()
LINES = """\
1,1,3,10,0:20,2,1,1,Ames Jump Shot,,1,Ames,0,,0,
1,2,4,10,4:50,,4,0,Bell REBOUND,,2,Bell,0,,0,
1,3,4,10,4:30,5,1,1,Ames 3PT Jump Shot (Bell 1 AST),,1,Ames,2,Bell,0,
1,4,4,10,4:00,,2,5,Bell BLOCK (1 BLK),MISS Cole Layup,3,Cole,0,,2,Bell
1,5,4,10,3:30,7,1,7,Ames Dunk,,1,Ames,0,,0,
1,6,4,10,3:00,6,3,10,,Cole Free Throw 1 of 1,3,Cole,0,,0,
1,7,4,10,0:10,,5,1,Ames Bad Pass Turnover,Diaz STEAL (1 STL),1,Ames,4,Diaz,0,
2,1,4,25,5:01,TIE,1,1,Ames Jump Shot,,1,Ames,0,,0,
2,2,4,25,5:00,,2,1,,MISS Diaz 3PT Jump Shot,4,Diaz,0,,0,
2,3,4,25,0:08,,2,1,MISS Bell Jump Shot,,2,Bell,0,,0,
2,4,4,25,0:03,-2,1,5,,Cole Layup,3,Cole,0,,0,
2,5,4,25,0:00,TIE,1,1,Ames Jump Shot,,1,Ames,0,,0,
3,1,5,31,1:00,4,1,7,Bell Dunk,,2,Bell,0,,0,
3,2,5,31,0:30,,5,11,Hosts Turnover: Shot Clock,,900,,0,,0,
3,3,5,31,0:05,1,1,1,,Diaz 3PT Jump Shot (Cole 2 AST),4,Diaz,3,Cole,0,
4,1,4,34,0:09,-1,1,1,Ames 3PT Jump Shot,,1,Ames,0,,0,
4,2,4,34,,,4,0,,Cole REBOUND,3,Cole,0,,0,
4,3,4,34,0:02,,3,10,,MISS Cole Free Throw 1 of 1,3,Cole,0,,0,
4,4,4,34,0:01,,4,0,Bell REBOUND,,2,Bell,0,,0,
""".splitlines()

# In leaderboard order.
EXPECTED_PHASE_SCORES = [
    (4, "Diaz", "Finals", 0.069, 0.138),
    (1, "Ames", "Unknown", 0.100, 0.100),
    (3, "Cole", "Playoffs", 0.060, 0.090),
    (2, "Bell", "Finals", 0.022, 0.044),
    (900, None, "Finals", 0.022, 0.044),
    (4, "Diaz", "Regular Season", 0.042, 0.042),
    (3, "Cole", "Finals", 0.018, 0.036),
    (1, "Ames", "Playoffs", 0.022, 0.033),
    (2, "Bell", "Regular Season", 0.023, 0.023),
    (1, "Ames", "Regular Season", 0.004, 0.004),
    (2, "Bell", "Unknown", 0.004, 0.004),
    (3, "Cole", "Regular Season", -0.009, -0.009),
    (3, "Cole", "Unknown", -0.030, -0.030),
    (4, "Diaz", "Playoffs", -0.030, -0.045),
]
EXPECTED_LEADERBOARD = [
    (1, 1, "Ames", 0.137),
    (2, 4, "Diaz", 0.135),
    (3, 3, "Cole", 0.087),
    (4, 2, "Bell", 0.071),
]


def build_csv_text(lines: list[str], header: str = HEADER) -> str:
    return "\n".join([header, *lines, ""])
