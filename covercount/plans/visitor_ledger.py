"""Monthly visitor totals, maintained incrementally from the change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, lag, lead, lit

from covercount.functions.basics import sum_or_zero, sums
from covercount.functions.calendar import month_label, month_start, wall_clock
from covercount.operators.changes import to_signed_rows
from covercount.operators.joins import union_by_name
from covercount.report.visitors import successful
from covercount.storage.replica import Replica
from covercount.storage.scratch import materialized
from covercount.storage.tables import KeyedTable, VersionedTable

_TOTALS_SCHEMA = {"month": "string", "bookings": "bigint", "total_visitors": "bigint"}
_RESTATEMENTS_SCHEMA = {
    "change_date": "date",
    "month": "string",
    "change": "bigint",
    "total_visitors": "bigint",
}


class VisitorLedger:
    """Persisted monthly totals, plus each reservation's contribution so it can be retracted.

    Each update writes all tables with the same version and commits the reservations last. A
    partially failed update is therefore retried from the previous version without double counting.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        tracked_columns = ["reservation_date", "party_size", "status"]
        self._reservations = Replica(
            spark, f"{output}/counted_bookings", "reservations", tracked_columns
        )
        self._totals = KeyedTable(
            spark, f"{output}/monthly_visitors", _TOTALS_SCHEMA, ["month"]
        )
        self.restatements = VersionedTable(
            spark, f"{output}/restatements", _RESTATEMENTS_SCHEMA
        )

    def start_from(self, reservations: DataFrame) -> None:
        """Initialize the ledger from an extract. No-op if it is already initialized."""
        if not self._reservations.is_started:
            self._totals.replace(
                _aggregate_monthly_deltas(reservations.withColumn("sign", lit(1))),
                version=0,
            )
            self._reservations.start_from(reservations)

    def totals(self) -> DataFrame:
        """Return ``total_visitors`` for each ``month`` that currently has successful reservations."""
        return (
            self._totals.read()
            .where(col("bookings") > 0)
            .select("month", "total_visitors")
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        """Apply one batch of changes to the totals."""
        with self._reservations.merging(changes, version) as replacements:
            self._add(_aggregate_monthly_deltas(to_signed_rows(replacements)), version)

    def apply_days(self, changes: DataFrame) -> None:
        """Apply one or more days of changes to the totals and log each day's restatements."""
        version = self._reservations.table.next_version()
        dated_changes = changes.withColumn(
            "change_date", col("changed_at").cast("date")
        )
        history_window = Window.partitionBy("reservation_id").orderBy("change_date")
        replacements = self._reservations.replacements(
            dated_changes, version, per=["change_date"]
        ).withColumns(
            {
                "replaced": coalesce(lag("row").over(history_window), "replaced"),
                "is_last": lead("change_date").over(history_window).isNull(),
            }
        )
        with materialized(replacements) as daily_replacements:
            deltas = _aggregate_monthly_deltas(
                to_signed_rows(daily_replacements, "change_date"), "change_date"
            )
            self._add(deltas, version)
            self._record(deltas, version)
            self._reservations.table.upsert(
                daily_replacements.where("is_last").select("row.*"), version=version
            )

    def _add(self, deltas: DataFrame, version: int) -> None:
        """Add ``deltas`` to the previous totals and upsert the affected months."""
        combined = union_by_name(
            self._totals.read(before=version), deltas.withColumn("touched", lit(True))
        )
        updated_totals = combined.groupBy("month").agg(
            *sums("bookings", "total_visitors"), bool_or("touched").alias("touched")
        )
        self._totals.upsert(updated_totals.where("touched"), version=version)

    def _record(self, deltas: DataFrame, version: int) -> None:
        """Rewrite the restatement log with one row per change date and month.

        The full rewrite attributes late-arriving changes to the day they were made. Each end-of-day
        total is the current total minus all later changes. Current totals have a null ``change_date``.
        """
        new_entries = deltas.withColumnRenamed("total_visitors", "change")
        month_window = Window.partitionBy("month")
        change_since_day_start = F.sum("change").over(
            month_window.orderBy(desc("change_date"))
        )
        end_of_day_total = (
            F.sum("total_visitors").over(month_window)
            - change_since_day_start
            + col("change")
        )
        existing_entries = self.restatements.read(before=version).drop("total_visitors")
        restatement_log = (
            union_by_name(existing_entries, new_entries, self._totals.read())
            .groupBy("change_date", "month")
            .agg(*sums("change", "total_visitors"))
            .withColumn("total_visitors", end_of_day_total)
            .where(col("change") != 0)
        )
        self.restatements.replace(restatement_log, version)


def restate_monthly_visitors(
    reservations: DataFrame, extracted_at: datetime, changes: DataFrame, output: str
) -> VisitorLedger:
    """Apply changes made at or after ``extracted_at``, ignoring the extract's ``updated_at`` values."""
    ledger = VisitorLedger(reservations.sparkSession, output)
    ledger.start_from(reservations.withColumn("updated_at", lit(None)))
    ledger.apply_days(changes.where(col("changed_at") >= wall_clock(extracted_at)))
    return ledger


def _aggregate_monthly_deltas(signed_rows: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate signed reservation rows into monthly ``bookings`` and ``total_visitors`` deltas."""
    return (
        successful(signed_rows)
        .groupBy(*group_cols, month_start("reservation_date").alias("month"))
        .agg(
            F.sum("sign").alias("bookings"),
            sum_or_zero(col("party_size").cast("bigint") * col("sign")).alias(
                "total_visitors"
            ),
        )
        .withColumn("month", month_label("month"))
    )
