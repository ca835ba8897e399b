"""Truncate timestamp columns to UTC days and hours, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros_sql(timestamp_col: str, interval_micros: int) -> str:
    micros = f"unix_micros(`{timestamp_col}`)"
    return f"({micros} - pmod({micros}, {interval_micros}))"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight = _floor_micros_sql(timestamp_col, MICROS_PER_DAY)
    return F.expr(f"date_from_unix_date(int({midnight} div {MICROS_PER_DAY}))")


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_micros({_floor_micros_sql(timestamp_col, MICROS_PER_HOUR)})"
    )
