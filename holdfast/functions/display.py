"""Format metrics for display and parse them back into numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import parse_number

NOT_AVAILABLE = "n/a"


def format_metric(
    number: Column, unit: str, decimals: int = 0, signed: bool = False
) -> Column:
    """Format a number like `$1,282` or `+3.5%`, rounding half to even. Null stays null."""
    if signed:
        sign = F.when(number < 0, "-").otherwise("+")
        formatted = F.concat(sign, F.format_number(F.abs(number), decimals))
    else:
        formatted = F.format_number(number, decimals)
    prefix = "$" if unit == "USD" else ""
    suffix = "%" if unit == "%" else ""
    return F.concat(F.lit(prefix), formatted, F.lit(suffix))


def parse_figure(display: Column) -> Column:
    """Parse the number from a formatted metric, ignoring any trailing note in parentheses."""
    numeric_text = F.substring_index(F.translate(display, "$,%", ""), "(", 1)
    return parse_number(F.trim(numeric_text))
