"""As-of joins that match each row to the nearest earlier or later event with the same key.

Rows and events are merged into one sorted sequence per key, so the work is linear. A range join
would compare every row with every event for that key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from covercount.functions.basics import known
from covercount.operators.joins import union_by_name
from covercount.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    following,
    previous,
)


def join_latest(
    rows: DataFrame, events: DataFrame, key: str, time: str, tie: str
) -> DataFrame:
    """Add a ``match`` struct with the key's latest event at or before the row's time, or null.

    Both sides must have the ``key``, ``time`` and ``tie`` columns. On each side, ``tie`` is a
    unique tiebreaker within a key and time; the event with the greatest value is selected. A null
    key or time never matches.
    """
    return _asof_join(rows, events, key, time, tie, previous)


def join_next(
    rows: DataFrame, events: DataFrame, key: str, time: str, tie: str
) -> DataFrame:
    """Like ``join_latest``, but match the first strictly later event, with the smallest ``tie``."""
    return _asof_join(rows, events, key, time, tie, following)


def _asof_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    tie: str,
    find_nearest: Callable[[str], RunningAggregate],
) -> DataFrame:
    event_structs = events.where(known(key, time)).select(
        key,
        time,
        tie,
        struct(*events.columns).alias("_event"),
        lit(False).alias("_is_row"),
    )
    merged = union_by_name(rows.withColumn("_is_row", lit(True)), event_structs)
    # At equal times events sort first, so they count as "at or before" a row rather than "after".
    ordered = OrderedGroups.of(merged, [key], [time, "_is_row", tie])
    matched = ordered.scan(match=find_nearest("_event")).rows.where("_is_row")
    return matched.select(
        *rows.columns, when(known(key, time), col("match")).alias("match")
    )
