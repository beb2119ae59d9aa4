"""Booking attempts, failures and cancellations per channel, over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from covercount.functions.status import CANCELLED, FAILED, has_status
from covercount.operators.changes import INSERT, UPDATE, has_op
from covercount.storage.tables import KeyedTable
from covercount.streaming.feeds import for_each_version

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"

_SCHEMA = {
    "window_start": "timestamp_ntz",
    "channel": "string",
    "tries": "bigint",
    "refusals": "bigint",
    "cancellations": "bigint",
}


def aggregate_activity_windows(changes_df: DataFrame) -> DataFrame:
    """Count activity per window and channel from streaming or batch reservation changes."""
    is_failed_or_cancelled = has_status(FAILED) | has_status(CANCELLED)
    return (
        changes_df.where(has_op(INSERT) | (has_op(UPDATE) & is_failed_or_cancelled))
        .select("change_id", "op", "status", "channel", "changed_at")
        .dropDuplicates(["change_id"])
        .groupBy(window("changed_at", WINDOW_LENGTH, WINDOW_SLIDE), "channel")
        .agg(
            count_if(has_op(INSERT)).alias("tries"),
            count_if(has_status(FAILED)).alias("refusals"),
            count_if(has_status(CANCELLED)).alias("cancellations"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*_SCHEMA)
    )


def writer(changes_df: DataFrame, output: str) -> DataStreamWriter:
    """Build a ``reservation_changes`` stream writer that upserts each batch's updated windows."""
    table = _windows_table(changes_df.sparkSession, output)
    return for_each_version(
        aggregate_activity_windows(changes_df), table.upsert, output
    ).outputMode("update")


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all windows as of the last committed batch, including open ones."""
    return _windows_table(spark, output).read()


def _windows_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/windows", _SCHEMA, ["window_start", "channel"])
