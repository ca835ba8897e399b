"""Arithmetic on ``array<double>`` columns, which are given by name."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from undertone.defaults import EPSILON, SCORE_SCALE


def _l2_norm_sql(vector_col: str) -> str:
    return f"sqrt(aggregate(`{vector_col}`, 0D, (total, x) -> total + x * x))"


def length(vector_col: str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.expr(_l2_norm_sql(vector_col))


def sparse_squared_norm(vector_col: str) -> Column:
    """Return the squared L2 norm of an MLlib vector."""
    return F.aggregate(
        F.unwrap_udt(vector_col)["values"], F.lit(0.0), lambda acc, x: acc + x * x
    )


def dot(left: str, right: str) -> Column:
    """Return the dot product of two vectors of equal size."""
    return F.expr(
        f"aggregate(zip_with(`{left}`, `{right}`, (x, y) -> x * y), 0D, (a, b) -> a + b)"
    )


def unit(vector_col: str) -> Column:
    """L2-normalize a vector; return null if it is near zero or contains null, NaN or infinity."""
    # Avoid nested lambdas: Spark cannot pass such an expression to a Python UDF.
    divisors = f"""
        transform(array({_l2_norm_sql(vector_col)}), norm ->
            CASE WHEN norm BETWEEN {EPSILON} AND {sys.float_info.max}
                 THEN array_repeat(norm, size(`{vector_col}`)) END
        )[0]
    """
    return F.expr(f"zip_with(`{vector_col}`, {divisors}, (x, norm) -> x / norm)")


def argmax_abs(vector_col: str) -> Column:
    """Return the 0-based index of the largest absolute value, or null for a near-zero vector.

    Values are compared at six decimal places, and ties resolve to the lowest index.
    """
    return F.expr(f"""
        CASE WHEN {_l2_norm_sql(vector_col)} >= {EPSILON} THEN
            transform(
                array(transform(`{vector_col}`, x -> rint(abs(x) * {SCORE_SCALE}D))),
                levels -> int(array_position(levels, array_max(levels))) - 1
            )[0]
        END
        """)


def posexplode_once(array_col: str) -> Column:
    """Apply ``posexplode`` to an expensive array column without evaluating it twice.

    For a plain column reference, Spark infers an empty-array filter that recomputes the column.
    """
    return F.expr(f"posexplode(slice(`{array_col}`, 1, size(`{array_col}`)))")
