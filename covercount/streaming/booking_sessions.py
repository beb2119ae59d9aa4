"""Sessionize each user's booking attempts. Late attempts can extend or merge sessions.

Without a watermark, Spark's ``session_window`` would have to output all sessions in every batch.
Instead, each batch is merged only with its own users' stored sessions that are close in time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from covercount.functions.basics import known, sums
from covercount.functions.calendar import wall_clock
from covercount.functions.status import FAILED, has_status
from covercount.operators.changes import INSERT, has_op
from covercount.operators.joins import union_by_name
from covercount.storage.scratch import materialized
from covercount.storage.tables import KeyedTable
from covercount.streaming.feeds import for_each_version

# A session ends after more than this many minutes of inactivity.
SESSION_GAP_MINUTES = 30

_SCHEMA = {
    "user_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "tries": "bigint",
    "refused": "bigint",
    "last_status": "string",
    "last_change_id": "bigint",
    "last_day": "date",
}


def writer(changes_df: DataFrame, output: str) -> DataStreamWriter:
    """Build a stream writer that upserts sessions from ``reservation_changes``."""
    table = _sessions_table(changes_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with materialized(_preaggregate_sessions(batch_df)) as bursts:
            stored = table.read_matching(
                bursts, "user_id", version, _is_within_session_gap(bursts)
            )
            table.upsert(_stitch(stored, bursts), version, remove_if=col("is_absorbed"))

    return for_each_version(_attempts_to_sessions(changes_df), process_batch, output)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all sessions as of the last committed batch, including open ones."""
    return _sessions_table(spark, output).read().drop("last_change_id", "last_day")


def _sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    keys = ["user_id", "session_start"]
    return KeyedTable(spark, f"{output}/sessions", _SCHEMA, keys, cluster_by="last_day")


def _is_within_session_gap(bursts: DataFrame) -> Column:
    """Match stored sessions within one gap of the time range of ``bursts``, however late they are.

    Later versions of a key never have an earlier ``session_end``. Parquet data skipping works on
    dates but not on ``timestamp_ntz``, which is why ``last_day`` exists; sessions with a null
    ``last_day`` are never skipped.
    """
    min_start, max_end = bursts.agg(
        F.min("session_start"), F.max("session_end")
    ).first()
    if min_start is None:
        return lit(False)
    gap = lit(timedelta(minutes=SESSION_GAP_MINUTES))
    lower_bound = wall_clock(min_start) - gap
    upper_bound = wall_clock(max_end) + gap
    is_recent = (col("last_day") >= lower_bound.cast("date")) | col("last_day").isNull()
    return (
        is_recent
        & (col("session_end") >= lower_bound)
        & (col("session_start") <= upper_bound)
    )


def _attempts_to_sessions(changes_df: DataFrame) -> DataFrame:
    """Deduplicate booking attempts and convert each to a single-attempt session."""
    return (
        changes_df.where(has_op(INSERT) & known("user_id"))
        .select(
            "user_id",
            col("changed_at").alias("session_start"),
            col("changed_at").alias("session_end"),
            lit(1).alias("tries"),
            has_status(FAILED).cast("int").alias("refused"),
            col("status").alias("last_status"),
            col("change_id").alias("last_change_id"),
        )
        .dropDuplicates(["last_change_id"])
    )


def _preaggregate_sessions(tries: DataFrame) -> DataFrame:
    """Merge each user's attempts per gap-length tumbling window, which cannot span two sessions.

    This reduces even the most active user to two rows per hour before any sorting.
    """
    tumbling_window = window("session_start", f"{SESSION_GAP_MINUTES} minutes")
    return _merge_sessions(tries.groupBy("user_id", tumbling_window)).drop("window")


def _stitch(stored: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus the keys of stored sessions merged into them."""
    user_window = Window.partitionBy("user_id").orderBy(
        "session_start", "last_change_id"
    )
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_session = col("session_start") - previous_max_end > lit(
        timedelta(minutes=SESSION_GAP_MINUTES)
    )
    partial_sessions_df = (
        union_by_name(stored.withColumn("stored_start", col("session_start")), bursts)
        .withColumn("is_after_pause", starts_new_session)
        .withColumn("pauses", count_if("is_after_pause").over(user_window))
    )
    sessions_df = _merge_sessions(
        partial_sessions_df.groupBy("user_id", "pauses"),
        collect_list("stored_start").alias("stored_starts"),
        bool_or(col("stored_start").isNull()).alias("has_news"),
    )
    session_keys = array_union(array("session_start"), "stored_starts")
    return (
        sessions_df.where("has_news")
        .withColumn("key", explode(session_keys))
        .withColumn("is_absorbed", col("key") != col("session_start"))
        .withColumns(
            {"session_start": col("key"), "last_day": col("session_end").cast("date")}
        )
    )


def _merge_sessions(grouped_sessions: GroupedData, *extra_aggs: Column) -> DataFrame:
    recency_key = struct("session_end", "last_change_id")
    return grouped_sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sums("tries", "refused"),
        *(
            max_by(name, recency_key).alias(name)
            for name in ("last_status", "last_change_id")
        ),
        *extra_aggs,
    )
