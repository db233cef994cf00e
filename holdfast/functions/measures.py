"""Null-safe aggregation and arithmetic helpers shared by all reports.

Sums ignore nulls and return 0 for empty input. Division by zero or null returns null.
Metrics are published unrounded and rounded only for comparison, so that floating-point
summation order cannot affect ranks or ties.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 6
THRESHOLD_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally over only the rows matching `where`."""
    return null_to_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def mean_where(value: Column | str, where: Column) -> Column:
    """Return the mean of `value` over the rows matching `where`."""
    return F.avg(F.when(where, as_column(value)))


def max_where(value: Column | str, where: Column) -> Column:
    """Return the maximum of `value` over the rows matching `where`."""
    return F.max(F.when(where, as_column(value)))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from `old` to `new`."""
    return (F.try_divide(new, old) - 1) * 100


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point noise before ranking, detecting ties or checking tolerances."""
    return F.round(value, COMPARISON_DECIMALS)
