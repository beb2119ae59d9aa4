"""Calendar labels and wall-clock arithmetic, independent of the session time zone and locale."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_format,
    datediff,
    floor,
    get,
    lit,
    month,
    trunc,
    when,
    year,
)

from covercount.functions.rounding import divide_toward_zero

# English weekday names and the Korean labels used in the report, starting on Monday.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKDAY_LABELS = ("월", "화", "수", "목", "금", "토", "일")


def wall_clock(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def weekday_name(weekday: Column) -> Column:
    """Return the English name for an ISO weekday number."""
    return get(lit(list(WEEKDAY_NAMES)), weekday - 1)


def weekday_label(weekday: Column) -> Column:
    """Return the Korean label for an ISO weekday number."""
    return get(lit(list(WEEKDAY_LABELS)), weekday - 1)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, a much cheaper grouping key than ``month_label``."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, for month arithmetic."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def month_from_number(months_since_epoch: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return add_months(lit(date(1970, 1, 1)), months_since_epoch)


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label such as ``2024-01``."""
    return date_format(date_col, "yyyy-MM")


def hour_of(seconds: Column) -> Column:
    """Extract the hour from seconds since midnight. Late seatings can exceed 24 and do not wrap."""
    return floor(seconds / 3600).cast("int")


def hour_label(seconds: Column) -> Column:
    """Format seconds since midnight as an hour label such as ``09시`` or ``25시``."""
    hour = hour_of(seconds)
    return concat(when(hour.between(0, 9), "0").otherwise(""), hour, lit("시"))


def slot_start() -> Column:
    """Return the slot's start time: midnight on ``reservation_date`` plus ``reservation_time``."""
    midnight = col("reservation_date").cast("timestamp_ntz")
    return midnight + lit(timedelta(seconds=1)) * col("reservation_time")


def lead_days() -> Column:
    """Return the lead time in calendar days from ``created_at`` to ``reservation_date``."""
    return datediff("reservation_date", col("created_at").cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, truncated toward zero.

    Avoids ``timestamp_diff``, which applies the session time zone's daylight-saving rules.
    """
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole minutes, truncated toward zero."""
    return divide_toward_zero(seconds_between(start, end), 60)
