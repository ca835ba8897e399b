"""Column expressions for rounding scores, applying thresholds and computing ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from undertone.defaults import EPSILON, SCORE_SCALE


def level(score_col: str) -> Column:
    """Quantize a score to a whole number of millionths. Equal results are treated as ties."""
    return F.expr(f"rint({score_col} * {SCORE_SCALE}D) + 0D")


def exceeds_threshold(score_col: str, threshold: Column | float) -> Column:
    """Return whether the score, rounded to six decimals, exceeds the threshold (false if null)."""
    return F.coalesce(level(score_col) / SCORE_SCALE > threshold, F.lit(False))


def to_basis_points(score_col: str) -> Column:
    """Convert a score to integer basis points, rounding half away from zero."""
    return F.expr(f"bigint(round({score_col} * 10000))")


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, unclamped, or null if the denominator is near zero."""
    return F.when(F.abs(denominator) >= EPSILON, F.try_divide(numerator, denominator))
