"""Maintain monthly visitor totals as bookings are created, moved, cancelled and deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from covercount.plans.visitor_ledger import VisitorLedger
from covercount.streaming.feeds import for_each_version


def writer(
    changes_df: DataFrame, output: str, reservations: DataFrame
) -> DataStreamWriter:
    """Build the stream writer for ``reservation_changes``.

    The first run bootstraps from the ``reservations`` snapshot.
    """
    ledger = VisitorLedger(changes_df.sparkSession, output)
    ledger.start_from(reservations)
    return for_each_version(changes_df, ledger.apply, output)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the visitor totals as of the last completed micro-batch."""
    return VisitorLedger(spark, output).totals()
