"""Maintain demand scores by time of day for the slots seen in the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from covercount.functions.basics import sums
from covercount.functions.calendar import hour_label
from covercount.operators.changes import to_signed_rows
from covercount.operators.joins import union_by_name
from covercount.report import demand
from covercount.storage.replica import Replica
from covercount.storage.tables import VersionedTable
from covercount.streaming.feeds import for_each_version

_SCORED_COLUMNS = (
    "reservation_time",
    "max_capacity",
    "remaining_capacity",
    "status",
    "created_at",
)
_PARTIAL_AGGREGATE_SCHEMA = {
    "reservation_time": "int",
    "max_capacity": "int",
    **dict.fromkeys(demand.PARTIAL_COUNTERS, "bigint"),
}
_SCORES_SCHEMA = {
    "reservation_time": "int",
    "hour": "string",
    "slots": "bigint",
    **dict.fromkeys(demand.PUBLISHED_MEASURES, "double"),
}


def writer(changes_df: DataFrame, output: str) -> DataStreamWriter:
    """Build the stream writer for ``slot_changes``.

    Each micro-batch subtracts the changed slots' old values from the partial aggregates and adds
    the new ones. The aggregates are integers, so no rounding error accumulates and unchanged slots
    are never re-aggregated.
    """
    spark = changes_df.sparkSession
    slots_replica = Replica(
        spark, f"{output}/slots", "reservation_slots", _SCORED_COLUMNS
    )
    partials_table = VersionedTable(
        spark, f"{output}/tallies", _PARTIAL_AGGREGATE_SCHEMA
    )
    scores_table = _scores_table(spark, output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with slots_replica.merging(batch_df, version) as replacements_df:
            partials_table.replace(
                _update_partial_aggregates(
                    partials_table.read(before=version), replacements_df
                ),
                version,
            )
        scores_df = demand.with_measures(
            demand.merge_partial_aggregates(
                partials_table.read().groupBy("reservation_time")
            )
        )
        scores_table.replace(
            scores_df.withColumn("hour", hour_label(col("reservation_time"))), version
        )

    return for_each_version(changes_df, process_batch, output)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the demand scores as of the last completed micro-batch."""
    return _scores_table(spark, output).read()


def _scores_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/scores", _SCORES_SCHEMA)


def _update_partial_aggregates(
    partials_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    change_totals_df = demand.aggregate_slots_by_capacity(
        to_signed_rows(replacements_df), ["reservation_time", "sign"]
    )
    deltas_df = change_totals_df.withColumns(
        {name: expr(f"{name} * sign") for name in demand.PARTIAL_COUNTERS}
    )
    return (
        union_by_name(partials_df, deltas_df)
        .groupBy("reservation_time", "max_capacity")
        .agg(*sums(*demand.PARTIAL_COUNTERS))
        .where(col("slots") > 0)
    )
