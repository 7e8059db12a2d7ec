"""Date parsing and UTC arithmetic, independent of the session time zone."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    trunc,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

from supplyops.config import NIGHTLY_RUN_HOUR

# A collection of business dates, where None represents a null date.
Days = Collection[date | None]

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH = date(1970, 1, 1)
# Epoch day used for null dates, far outside the valid date range.
_NULL_DAY_SENTINEL = -(10**9)

# Full-match regex for each date format. A regex check plus a cast is several times faster than the
# datetime pattern parser, which throws an exception internally for every value in another format.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": rf"^{_YEAR_PATTERN}-\d\d-\d\d\z",
    "yyyyMMdd": rf"^{_YEAR_PATTERN}\d{{4}}\z",
    "MM/dd/yyyy": rf"^\d\d/\d\d/{_YEAR_PATTERN}\z",
    "M/d/yyyy": rf"^\d\d?/\d\d?/{_YEAR_PATTERN}\z",
    "M/d/yyyy H:mm": rf"^\d\d?/\d\d?/{_YEAR_PATTERN} (?:[01]?\d|2[0-3]):[0-5]\d\z",
    "d-MMM-yy": r"^\d\d?-[A-Za-z]{3}-\d\d\z",
}


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first format that matches the entire untrimmed string, or return null."""
    return coalesce(*(_parse_with_format(text, date_format) for date_format in formats))


def _parse_with_format(text: Column, date_format: str) -> Column:
    if date_format not in _DATE_FORMAT_PATTERNS:
        return try_to_date(text, date_format)
    if date_format == "yyyy-MM-dd":
        parsed = text.try_cast("date")
    elif date_format == "yyyyMMdd":
        parsed = concat_ws(
            "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
        ).try_cast("date")
    elif "/" in date_format:
        year = substring_index(text, "/", -1).substr(1, 4)
        month_and_day = substring_index(text, "/", 2)
        parsed = concat_ws(
            "-", year, replace(month_and_day, lit("/"), lit("-"))
        ).try_cast("date")
    else:
        parsed = try_to_date(text, date_format)
    return when(text.rlike(_DATE_FORMAT_PATTERNS[date_format]), parsed)


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def to_date_key(date_column: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        F.year(date_column) * 10_000
        + F.month(date_column) * 100
        + dayofmonth(date_column)
    )


def is_in_dates(date_column: Column, dates: Days) -> Column:
    """Check whether a date is in ``dates``. Never returns null."""
    epoch_days = [(day - _EPOCH).days if day else _NULL_DAY_SENTINEL for day in dates]
    return coalesce(unix_date(date_column), lit(_NULL_DAY_SENTINEL)).isin(epoch_days)


def is_in_date_range(date_column: Column, start: date, end: date) -> Column:
    """Check whether a date is between ``start`` and ``end``, inclusive.

    The bounds are passed as strings so that mistyped years such as 0024 reach Spark unchanged.
    """
    return date_column.between(
        *(lit(bound.isoformat()).cast("date") for bound in (start, end))
    )


def utc_midnight(date_column: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(date_column) * MICROS_PER_DAY)


def utc_date(instant: Column | str, shift_micros: int = 0) -> Column:
    """Return the UTC date of a timestamp, optionally offset by ``shift_micros`` first."""
    micros = unix_micros(instant) + shift_micros
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as "yyyy-MM-dd HH:mm:ss" in UTC, with fractional seconds only if nonzero."""
    epoch = lit(_EPOCH.isoformat()).cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch).cast("string")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded number of hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def run_time(run_date: date) -> datetime:
    """Return the start time of the nightly run for ``run_date``."""
    return datetime.combine(
        run_date + timedelta(days=1), time(NIGHTLY_RUN_HOUR), timezone.utc
    )


def months_before(reference_date: date, months: int) -> date:
    """Return the first day of the month ``months`` months before ``reference_date``."""
    year, month = divmod(
        reference_date.year * 12 + reference_date.month - 1 - months, 12
    )
    return date(year, month + 1, 1)
