"""Strict string parsers that return null or a default for invalid input instead of raising.

Spark's casts are lenient (``4F`` parses as a double, ``2023-5-7`` as a date), so a regex validates
the format and the cast only checks the range.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    split,
    substring_index,
    typeof,
    when,
)

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_PATTERN = r"\d\d:[0-5]\d:[0-5]\d"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, returning null on overflow."""
    return when(is_full_match(text, _INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``."""
    return when(is_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def clock_seconds(clock: Column) -> Column:
    """Convert a database TIME string (``[-]H:mm:ss[.f]``) to seconds. Hours may exceed 24."""
    parts = split(clock, "[:.]")
    hours, minutes, seconds = (
        get(parts, index).try_cast("smallint") for index in range(3)
    )
    sign = when(clock.startswith("-"), -1).otherwise(1)
    return hours * 3600 + sign * (minutes * 60 + seconds)


def parse_time_of_day(text: Column) -> Column:
    """Parse ``HH:mm:ss`` (up to 99:59:59) or a timestamp's time part as seconds since midnight."""
    is_valid = is_full_match(text, _TIME_PATTERN) | parse_timestamp(text).isNotNull()
    return when(is_valid, clock_seconds(substring_index(text, " ", -1)))


def float_or_default(value: Column, default: float = 0.0) -> Column:
    """Convert a number or string to a finite double, or return ``default``. Strings are trimmed."""
    trimmed = _to_trimmed_string(value)
    number = trimmed.try_cast("double")
    return when(
        is_full_match(trimmed, _DECIMAL_PATTERN) & (F.abs(number) < math.inf), number
    ).otherwise(default)


def int_or_default(value: Column, default: int = 0) -> Column:
    """Convert a value to a 64-bit integer, or return ``default``.

    Numeric values are truncated, but decimal strings such as ``4.0`` are treated as invalid.
    """
    from_text = when(
        typeof(value) == "string", parse_integer(_to_trimmed_string(value), "bigint")
    )
    return coalesce(from_text.otherwise(value.try_cast("bigint")), lit(default))


def _to_trimmed_string(value: Column) -> Column:
    return btrim(value.cast("string"), lit(string.whitespace))
