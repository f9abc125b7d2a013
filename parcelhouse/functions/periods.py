"""Calendar period helpers for date columns. Weeks run from Monday to Sunday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    last_day,
    lit,
    month,
    sequence,
    transform,
    trunc,
    weekday,
    year,
)

from parcelhouse.functions.text import as_column

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DAYS_PER_PERIOD = {"day": 1, "week": 7}
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def period_start(day: Column | str, unit: str, offset: int = 0) -> Column:
    """Truncate ``day`` to its day, week, month, quarter or year, then shift it by ``offset`` periods."""
    day = as_column(day).cast("date")
    start = day if unit == "day" else trunc(day, unit)
    if unit in _DAYS_PER_PERIOD:
        return date_add(start, offset * _DAYS_PER_PERIOD[unit])
    return add_months(start, offset * _MONTHS_PER_PERIOD[unit])


def period_end(day: Column | str, unit: str, offset: int = 0) -> Column:
    """Return the last day of the period that begins at ``period_start``."""
    return date_sub(period_start(day, unit, offset + 1), 1)


def same_week(first: Column | str, second: Column | str) -> Column:
    """Check whether two dates or timestamps fall in the same week, even across a year boundary."""
    return period_start(first, "week") == period_start(second, "week")


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return year(day) * 12 + month(day) - 1


def weekday_name(day: Column | str) -> Column:
    """Return the English name of the weekday."""
    return lit(list(WEEKDAYS))[weekday(day)]


def is_leap_year(day: Column | str) -> Column:
    """Check whether the date falls in a leap year."""
    return dayofyear(period_end(day, "year")) == 366


def date_sequence(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Return an array of dates from ``start`` through ``end``, ``step`` days apart. Requires ``start <= end``."""
    offsets = sequence(lit(0), datediff(end, start), lit(step))
    return transform(offsets, lambda offset: date_add(start, offset))


def is_step_day(day: Column | str, step: int) -> Column:
    """Check whether the date is a multiple of ``step`` days after the first of its month, or is the month's last day."""
    return ((dayofmonth(day) - 1) % step == 0) | (as_column(day) == last_day(day))
