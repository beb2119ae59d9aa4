"""Detect bookings cancelled within one hour, a sign that seats are being held and released."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from covercount.functions.calendar import seconds_between, wall_clock
from covercount.functions.rounding import divide_toward_zero
from covercount.functions.status import CANCELLED, has_status
from covercount.operators.changes import INSERT, UPDATE, has_op
from covercount.sources.schemas import to_ddl
from covercount.streaming.feeds import with_checkpoint

MAX_CANCELLATION_DELAY = timedelta(minutes=60)

ROCKSDB_SETTINGS = {
    # Use one state store per partition for the join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SCHEMA = {
    "booking_change_id": "bigint",
    "cancel_change_id": "bigint",
    "reservation_id": "bigint",
    "user_id": "bigint",
    "booked_at": "timestamp_ntz",
    "seconds_held": "bigint",
}


def join_quick_cancellations(changes_df: DataFrame) -> DataFrame:
    """Join bookings to their quick cancellations, given streaming or batch reservation changes.

    The join key includes a time bucket, which spreads a frequently changed reservation across
    tasks and compares each booking only with cancellations in the same or the next bucket.
    """
    epoch_seconds = seconds_between(wall_clock(datetime(1970, 1, 1)), col("changed_at"))
    time_bucket = divide_toward_zero(
        epoch_seconds, int(MAX_CANCELLATION_DELAY.total_seconds())
    )
    bucketed_df = changes_df.withColumn("period", time_bucket)
    bookings_df = (
        bucketed_df.where(has_op(INSERT))
        .select("reservation_id", "period", "change_id", "changed_at", "user_id")
        .dropDuplicates(["change_id"])
        .withColumnsRenamed(
            {"change_id": "booking_change_id", "changed_at": "booked_at"}
        )
    )
    cancellations_df = (
        bucketed_df.where(has_op(UPDATE) & has_status(CANCELLED))
        .select("reservation_id", "period", "change_id", "changed_at")
        .dropDuplicates(["change_id"])
        .withColumnsRenamed(
            {"change_id": "cancel_change_id", "changed_at": "cancelled_at"}
        )
        .withColumn("period", explode(array(col("period") - 1, "period")))
    )
    booked_at = col("booked_at")
    cancelled_at = col("cancelled_at")
    return (
        bookings_df.join(cancellations_df, ["reservation_id", "period"])
        .where(cancelled_at.between(booked_at, booked_at + lit(MAX_CANCELLATION_DELAY)))
        .withColumn("seconds_held", seconds_between(booked_at, cancelled_at))
        .select(*_SCHEMA)
    )


def writer(changes_df: DataFrame, output: str) -> DataStreamWriter:
    """Build the stream writer for ``reservation_changes``.

    Matched pairs are never updated, so Spark's built-in file sink can append them.
    """
    sink = (
        join_quick_cancellations(changes_df)
        .writeStream.format("parquet")
        .option("path", f"{output}/pairs")
    )
    return with_checkpoint(sink, output)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the booking-cancellation pairs as of the last completed micro-batch."""
    return spark.read.schema(to_ddl(_SCHEMA)).parquet(f"{output}/pairs")
