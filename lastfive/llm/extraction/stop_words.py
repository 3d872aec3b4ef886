"""Stop words whose density distinguishes prose from lists, labels and menus."""

# The most common function words in English, German, French and Spanish.
_ENGLISH = (
    "a about all an and are as at be been but by can for from had has have he her his i if in is it"
    " its not of on or our she so that the their there they this to was we were what when which who"
    " will with would you"
)
_GERMAN = (
    "aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im"
    " ist mit nach nicht noch oder sich sie sind und von war wie wird zu"
)
_FRENCH = (
    "à au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus"
    " pour que qui sa se son sont sur un une vous"
)
_SPANISH = (
    "al como con del el esta este ha las lo los más no o para pero por su sus una y ya"
)

STOP_WORDS = frozenset(f"{_ENGLISH} {_GERMAN} {_FRENCH} {_SPANISH}".split())
