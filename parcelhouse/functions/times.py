"""Parsing and arithmetic for source timestamps, which arrive as strings in local time (UTC+8, no DST).

Parsed values are ``timestamp_ntz`` and are never converted to a time-zone-aware type, so results do not depend on
the session time zone or its DST gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    datediff,
    expr,
    find_in_set,
    lit,
    make_dt_interval,
    replace,
    substring,
    translate,
    when,
    year,
)

from parcelhouse.functions.text import as_column

UTC_OFFSET_SECONDS = 8 * 3600
SECONDS_PER_DAY = 86_400
MAX_SHIFT_MINUTES = 10_000_000

# Supported timestamp formats, for the years 1900 to 2099.
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_MONTH_PATTERN = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
STANDARD_TIME_PATTERN = (
    rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}\z"
)
MICROSECOND_TIME_PATTERN = (
    rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}\.[0-9]{{6}}\z"
)
SLASH_TIME_PATTERN = (
    rf"^{_YEAR_PATTERN}/[0-9]{{1,2}}/[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{2}}\z"
)
JAVA_DATE_PATTERN = rf"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:{_MONTH_PATTERN}) [0-9]{{2}} {_TIME_OF_DAY_PATTERN} CST {_YEAR_PATTERN}\z"
EPOCH_PATTERN = r"^[0-9]{1,10}\z"

_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def valid_time(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Return null for any other format or an invalid date."""
    text = as_column(text)
    return when(text.rlike(STANDARD_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_microsecond_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSSSSS``, the format used in the freight feed's envelopes."""
    text = as_column(text)
    return when(text.rlike(MICROSECOND_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def slashed_time(text: Column | str) -> Column:
    """Parse the spreadsheet form ``2023/6/2 9:05``."""
    text = as_column(text)
    return when(
        text.rlike(SLASH_TIME_PATTERN),
        translate(text, "/", "-").try_cast("timestamp_ntz"),
    )


def worded_time(text: Column | str) -> Column:
    """Parse ``Fri Jun 02 09:05:00 CST 2023``. The weekday is not checked against the date."""
    text = as_column(text)
    month = find_in_set(substring(text, 5, 3), lit(_MONTH_PATTERN.replace("|", ",")))
    normalized = concat_ws(
        "-", substring(text, 25, 4), month.cast("string"), substring(text, 9, 11)
    )
    return when(text.rlike(JAVA_DATE_PATTERN), normalized.try_cast("timestamp_ntz"))


def epoch_time(text: Column | str) -> Column:
    """Parse Unix epoch seconds into a local timestamp."""
    text = as_column(text)
    time = from_local_epoch_seconds(
        when(text.rlike(EPOCH_PATTERN), text.try_cast("bigint")) + UTC_OFFSET_SECONDS
    )
    return when(year(time) <= 2099, time)


FORMS = {
    "standard": valid_time,
    "slashed": slashed_time,
    "worded": worded_time,
    "epoch": epoch_time,
}


def valid_day(text: Column | str) -> Column:
    """Extract the date from a timestamp string; null if invalid."""
    return valid_time(text).cast("date")


def valid_month(text: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a timestamp string; null if invalid."""
    return when(valid_time(text).isNotNull(), substring(text, 1, 7))


def format_date(text: Column | str, separator: str = "-") -> Column:
    """Format a timestamp string as year, month and day joined by ``separator``; null if invalid."""
    formatted = replace(substring(text, 1, 10), lit("-"), lit(separator))
    return when(valid_time(text).isNotNull(), formatted)


def time_text(time: Column | str) -> Column:
    """Format a second-precision timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(time).cast("string")


def to_local_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 local time, for arithmetic and compact sort keys."""
    return seconds_between(expr(_EPOCH_NTZ_SQL), time)


def from_local_epoch_seconds(seconds: Column | str) -> Column:
    """Convert local epoch seconds to a timestamp; the inverse of ``to_local_epoch_seconds``."""
    return expr(_EPOCH_NTZ_SQL) + as_column(seconds) * expr("INTERVAL 1 SECOND")


def epoch_seconds(time: Column | str) -> Column:
    """Convert a local timestamp to Unix epoch seconds."""
    return to_local_epoch_seconds(time) - UTC_OFFSET_SECONDS


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return (seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def shift_minutes(time: Column | str, minutes: Column | str) -> Column:
    """Add ``minutes`` to a timestamp; null if the shift exceeds ``MAX_SHIFT_MINUTES`` in either direction."""
    minutes = as_column(minutes)
    valid_minutes = when(
        minutes.between(-MAX_SHIFT_MINUTES, MAX_SHIFT_MINUTES), minutes
    )
    return as_column(time) + valid_minutes * expr("INTERVAL 1 MINUTE")


def shift_days(time: Column | str, days: int) -> Column:
    """Add ``days`` (which may be negative) to a timestamp, preserving the time of day."""
    return as_column(time) + make_dt_interval(lit(days))


def is_within(time: Column, start: Column | str, end: Column | str) -> Column:
    """Check whether ``start <= time <= end``; false if any of them is null."""
    return coalesce(time.between(as_column(start), as_column(end)), lit(False))
