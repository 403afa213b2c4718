"""Code values of the shopping log and the repeat-buyer set."""

# action codes
VIEW = 0
CART = 1
PURCHASE = 2
FAVOURITE = 3

# gender codes
FEMALE = 0
MALE = 1
GENDER_UNKNOWN = 2

# repeat-buyer labels; NULL marks a pair still to be predicted
REPEAT_BUYER = 1
NOT_REPEAT_BUYER = 0
OUT_OF_SCOPE = -1

# the year of every event date in the log (month and day are stored alone)
LOG_YEAR = 2026
