"""Strict numeric parsing. Invalid input becomes null and never raises an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept NaN, inf, 1d, hexadecimal notation and surrounding tabs.
_DECIMAL_PATTERN = r"\A[0-9.eE+-]++\z"
_SMALL_INTEGER_PATTERN = r"\A[0-9]{1,9}+\z"
_NON_NUMERIC_PATTERN = r"[^0-9.\-]"


def _try_parse_double(text: Column) -> Column:
    return F.when(F.rlike(text, F.lit(_DECIMAL_PATTERN)), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return F.nullif(
        F.nullif(_try_parse_double(text), F.lit(math.inf)), F.lit(-math.inf)
    )


def parse_int(text: Column) -> Column:
    """Parse a number as an int, rounding half away from zero. Return null on overflow."""
    is_small_int = F.rlike(text, F.lit(_SMALL_INTEGER_PATTERN))
    return F.when(is_small_int, text.cast("int")).otherwise(
        F.round(_try_parse_double(text)).try_cast("int")
    )


def parse_money(text: Column) -> Column:
    """Parse an amount with currency symbols or separators, such as `$1,204.50` or `USD 80`."""
    return parse_number(F.regexp_replace(text, _NON_NUMERIC_PATTERN, ""))


def rescale_percent(rate: Column, threshold: float = 1.0) -> Column:
    """Normalize a rate to the 0-1 scale, treating values above `threshold` as percentages."""
    return F.when(rate > threshold, rate / 100).otherwise(rate)


def is_out_of_range(
    value: Column, low: float | None = None, high: float | None = None
) -> Column:
    """Check whether the value is below `low` or above `high`. Omitted bounds are ignored."""
    too_low = F.lit(False) if low is None else value < low
    too_high = F.lit(False) if high is None else value > high
    return too_low | too_high


def null_where(value: Column, condition: Column) -> Column:
    """Replace the value with null where the condition is true."""
    return F.when(condition, None).otherwise(value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)
