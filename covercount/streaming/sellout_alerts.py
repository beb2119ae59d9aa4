"""Emit alerts when slots sell out or reopen, and retract any invalidated by late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from covercount.functions.status import AVAILABLE, SOLD_OUT
from covercount.operators.changes import CHANGE_ORDER, has_status_after_change
from covercount.operators.joins import skew_safe_join, union_by_name
from covercount.operators.ordered import OrderedGroups, previous
from covercount.storage.scratch import materialized
from covercount.storage.tables import KeyedTable
from covercount.streaming.feeds import for_each_version

_LOG_SCHEMA = {
    "slot_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
    "is_full": "boolean",
    "is_open": "boolean",
    "remaining_capacity": "int",
}
_ALERTS_SCHEMA = {
    "change_id": "bigint",
    "slot_id": "bigint",
    "alert": "string",
    "changed_at": "timestamp_ntz",
    "remaining_capacity": "int",
}


def writer(changes_df: DataFrame, output: str) -> DataStreamWriter:
    """Build the stream writer for ``slot_changes``.

    A late-arriving change can fall anywhere in a slot's history, so the history is kept in a table.
    As a state store value, a hot slot's entire history would have to fit in one task's memory.
    """
    spark = changes_df.sparkSession
    log_table = KeyedTable(
        spark, f"{output}/log", _LOG_SCHEMA, ["slot_id", "change_id"]
    )
    alerts_table = _alerts_table(spark, output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        history_df = log_table.read_matching(batch_df, "slot_id", before=version)
        with materialized(_get_affected_changes(history_df, batch_df)) as affected_df:
            alerts_table.upsert(
                _detect_alerts(affected_df), version, remove_if=col("alert").isNull()
            )
        log_table.upsert(batch_df.distinct(), version)

    status_flags = {
        "is_full": has_status_after_change(SOLD_OUT),
        "is_open": has_status_after_change(AVAILABLE),
    }
    return for_each_version(
        changes_df.withColumns(status_flags).select(*_LOG_SCHEMA), process_batch, output
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts that are still valid as of the last completed micro-batch."""
    return _alerts_table(spark, output).read()


def _alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/alerts", _ALERTS_SCHEMA, ["change_id"])


def _get_affected_changes(earlier: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each slot's deduplicated changes, starting at its earliest change in the batch.

    The immediately preceding change is also included, with ``is_affected`` set to false.
    """
    sort_key = struct(*CHANGE_ORDER)
    oldest_new_df = batch_df.groupBy("slot_id").agg(F.min(sort_key).alias("oldest_new"))
    affected_id = when(sort_key >= col("oldest_new"), col("change_id"))
    return (
        skew_safe_join(union_by_name(earlier, batch_df), oldest_new_df, ["slot_id"])
        .groupBy("slot_id", affected_id.alias("affected_id"))
        .agg(max_by(struct(*_LOG_SCHEMA), sort_key).alias("change"))
        .select("change.*", col("affected_id").isNotNull().alias("is_affected"))
    )


def _detect_alerts(changes_df: DataFrame) -> DataFrame:
    """Return the affected changes with an ``alert`` column, which is null if none is triggered."""
    slot_histories = OrderedGroups.of(changes_df, ["slot_id"], CHANGE_ORDER)
    was_full = col("was_full").eqNullSafe(True)
    alert = when(col("is_full") & ~was_full, "sold_out").when(
        col("is_open") & was_full, "reopened"
    )
    lagged_df = slot_histories.scan(was_full=previous("is_full")).rows
    return lagged_df.where("is_affected").withColumn("alert", alert)
