"""Mixed-format date parsing and calendar month helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported formats: yyyy-MM-dd with an optional HH:mm:ss, and dd/MM/yyyy.
_ISO_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_DAY_FIRST_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_ISO_MONTH_START_PATTERN = r"\A[12]\d\d\d-\d\d-01\z"


def _to_iso_string(text: Column) -> Column:
    reordered = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    is_iso = F.rlike(text, F.lit(_ISO_DATE_PATTERN))
    is_day_first = F.rlike(text, F.lit(_DAY_FIRST_PATTERN))
    return F.when(is_iso, text).when(is_day_first, reordered)


def parse_date(text: Column) -> Column:
    """Parse a date in a supported format, or return null. Slash-separated dates are day-first."""
    return _to_iso_string(text).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse like `parse_date`, but keep the time of day and interpret it as UTC."""
    with_time = F.rpad(_to_iso_string(text), len("yyyy-MM-dd HH:mm:ss"), " 00:00:00")
    return F.concat(with_time, F.lit("Z")).try_cast("timestamp")


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def parse_month(text: Column) -> Column:
    """Parse a date to its month start. Nearly all values already are one and take a fast path."""
    is_month_start = F.rlike(text, F.lit(_ISO_MONTH_START_PATTERN))
    return F.when(is_month_start, text.try_cast("date")).otherwise(
        truncate_to_month(parse_date(text))
    )


def format_month(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date, "yyyy-MM")


def month_index(date: Column | str) -> Column:
    """Return the number of calendar months since January 1970."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_from_index(index: Column | str) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return F.add_months(F.expr("DATE '1970-01-01'"), index)


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return month_index(end) - month_index(start)
