"""Default model and classifier settings. Jobs accept parameters to override them."""

from dataclasses import dataclass

# Maximum vocabulary size, number of concepts, number of nearest neighbors and decision threshold.
MAX_TERMS = 200_000
RANK = 18
NEIGHBORS = 10
THRESHOLD = 0.5

# Ranks and thresholds evaluated by the grid search.
GRID_RANKS = (17, 18)
GRID_THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7)

# Number of results returned by a top-N query.
TOP_N = 10

# Scores are compared at six decimal places so that floating-point noise cannot break ties.
SCORE_SCALE = 1e6

# Vector norms and denominators with a magnitude below this are treated as zero.
EPSILON = 1e-6


@dataclass(frozen=True)
class Classes:
    """Labels for the positive (flagged) class and the negative (default) class."""

    positive: str = "sara"
    negative: str = "normal"


CLASSES = Classes()
