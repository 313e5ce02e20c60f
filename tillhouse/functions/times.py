"""Timestamp parsing and date arithmetic. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    month,
    quote,
    raise_error,
    rlike,
    substring_index,
    to_date,
    trunc,
    when,
    year,
)

# Y-M-D, optionally followed by H:M or H:M:S and fractional seconds. Only the year must be zero-padded.
PARSEABLE_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?)? *\z"
)
STANDARD_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

INVALID_TIMESTAMP_MESSAGE = "Unreadable time text: "


def try_parse_time(column: str) -> Column:
    """Parse a string as a ``timestamp_ntz`` truncated to seconds. Return null if it is missing or invalid.

    The pattern rejects formats that Spark's cast would accept (time zones, a bare year, a ``T`` separator);
    the cast rejects dates and times that do not exist.
    """
    whole_seconds = substring_index(column, ".", 1)
    return when(
        rlike(column, lit(PARSEABLE_TIMESTAMP_PATTERN)),
        whole_seconds.try_cast("timestamp_ntz"),
    )


def parse_time(column: str) -> Column:
    """Parse like :func:`try_parse_time`, but fail the job when an invalid non-null value is evaluated."""
    parse_error = raise_error(concat(lit(INVALID_TIMESTAMP_MESSAGE), quote(column)))
    return coalesce(try_parse_time(column), when(isnotnull(column), parse_error))


def try_parse_date(column: str) -> Column:
    """Parse the date from a timestamp string. Return null if it is missing or invalid."""
    return to_date(try_parse_time(column))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Return the number of calendar months from ``earlier`` to ``later``, ignoring the day of the month."""
    return (year(later) - year(earlier)) * 12 + month(later) - month(earlier)


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` columns as a decimal, assuming 24-hour days.

    ``timestampdiff`` would convert both to the session time zone first, so DST transitions would affect the result.
    """
    return (col(end) - col(start)).cast("interval second").cast("decimal(18,6)")
