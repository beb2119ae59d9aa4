"""Maintain each slot's remaining capacity and status by merging the slot change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from covercount.storage.replica import Replica
from covercount.streaming.feeds import for_each_version


def writer(changes_df: DataFrame, output: str, slots: DataFrame) -> DataStreamWriter:
    """Build the stream writer for ``slot_changes``.

    The first run bootstraps from the ``slots`` snapshot.
    """
    replica = _slots_replica(changes_df.sparkSession, output)
    replica.start_from(slots)
    return for_each_version(changes_df, replica.merge, output)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the slots as of the last completed micro-batch."""
    return _slots_replica(spark, output).read()


def _slots_replica(spark: SparkSession, output: str) -> Replica:
    return Replica(spark, f"{output}/slots", "reservation_slots")
