"""Default qualification thresholds and other parameters of the auction strategy."""

from dataclasses import dataclass

# Minimum balls faced or bowled for a player's rates to be considered reliable.
MIN_BALLS = 500
ALL_ROUNDER_MIN_BALLS_BOWLED = 300

# Anchors and hard hitters must have batted in more than two seasons.
MIN_SEASONS = 3
ANCHOR_MIN_STRIKE_RATE = 130

# Shortlist ten players per category, of whom the franchise aims to sign up to three.
SHORTLIST_LENGTH = 10
PRIORITY_PLACES = 3

# The lowest price at which a player enters the auction.
BASE_PRICE = 20.0

# Conventional run value of a wicket, used to compare batting and bowling.
RUNS_PER_WICKET = 20

# Default per-ball rates to assume when no data is available.
ORDINARY_RUNS_PER_BALL = 1.25
ORDINARY_WICKETS_PER_BALL = 0.05


@dataclass(frozen=True)
class ShortlistThresholds:
    """Per-franchise shortlist criteria. With ``exclude_na``, 'NA' does not count as a dismissal."""

    list_length: int = SHORTLIST_LENGTH
    min_balls: int = MIN_BALLS
    all_rounder_balls_bowled: int = ALL_ROUNDER_MIN_BALLS_BOWLED
    min_seasons: int = MIN_SEASONS
    anchor_strike_rate: float = ANCHOR_MIN_STRIKE_RATE
    exclude_na: bool = False
