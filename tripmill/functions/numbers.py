"""Exact integer division and null-safe, NaN-safe numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit

MEBIBYTE = 1024 * 1024


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. The dividend must be non-negative."""
    return int_div(dividend + divisor - 1, divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def add_or_zero(*columns: str) -> Column:
    """Add columns row-wise, treating null as 0."""
    first, *rest = [coalesce(column, lit(0)) for column in columns]
    return sum(rest, first)
