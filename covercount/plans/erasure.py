"""Erase deleted accounts from stored bookings and feeds while preserving all totals."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from covercount.functions.basics import known
from covercount.functions.calendar import wall_clock
from covercount.operators.joins import broadcast_if_small, union_by_name
from covercount.sources.schemas import SCHEMAS, Source, id_column
from covercount.storage.scratch import open_workspace
from covercount.storage.tables import VersionedTable

# Maps each table that references accounts to its column of user-entered text.
FREE_TEXT_COLUMNS = {
    "reservations": "request_note",
    "reservation_changes": "request_note",
    "profile_updates": "payload",
}


class UnerasedVersionsError(RuntimeError):
    """Raised when superseded table versions from earlier runs still reference deleted accounts."""

    def __init__(self, paths: list[str]) -> None:
        super().__init__(
            f"remove these superseded versions to finish erasing: {', '.join(paths)}"
        )
        self.paths = paths


def find_deleted_accounts(
    users: DataFrame, tables: Mapping[str, DataFrame], extracted_at: datetime
) -> DataFrame:
    """Return each ``user_id`` referenced before ``extracted_at`` but missing from ``users``."""
    references = (
        tables["reservations"],
        tables["reservation_changes"].where(
            col("changed_at") < wall_clock(extracted_at)
        ),
        tables["profile_updates"].where(col("saved_at") < wall_clock(extracted_at)),
    )
    user_ids = union_by_name(*(df.select("user_id") for df in references)).where(
        known("user_id")
    )
    return user_ids.distinct().join(users.select("user_id"), "user_id", "left_anti")


def erase_accounts(df: DataFrame, table_name: str, deleted_ids: DataFrame) -> DataFrame:
    """Drop deleted accounts' profile messages, or null out the user id and note on their bookings."""
    if table_name == "profile_updates":
        return df.join(deleted_ids, "user_id", "left_anti")
    flagged = df.join(
        deleted_ids.withColumn("is_deleted", lit(True)), "user_id", "left"
    )
    is_retained = col("is_deleted").isNull()
    redacted = {
        name: when(is_retained, col(name))
        for name in ("user_id", FREE_TEXT_COLUMNS[table_name])
    }
    return flagged.withColumns(redacted).drop("is_deleted")


def write_erased_tables(
    source: Source, output: str, extracted_at: datetime
) -> dict[str, VersionedTable]:
    """Write the source's bookings and feeds to ``output`` with deleted accounts erased.

    The tables are staged in scratch space, which is cleaned up even on failure, and are published
    only after erasure. An interrupted run therefore leaves nothing to erase and is safe to rerun.

    Versions published by earlier runs may reference accounts that have since been deleted. Jobs
    never remove another run's files, so in that case this publishes the new versions and then
    raises ``UnerasedVersionsError``.
    """
    spark = source.spark
    tables = {
        name: VersionedTable(spark, f"{output}/{name}", SCHEMAS[name])
        for name in FREE_TEXT_COLUMNS
    }
    with open_workspace(spark) as workspace:
        staged = {name: workspace.store(source.read(name)) for name in tables}
        deleted_ids = find_deleted_accounts(source.read("users"), staged, extracted_at)
        deleted_ids = broadcast_if_small(*workspace.store_counted(deleted_ids))
        for name, table in tables.items():
            table.replace(erase_accounts(staged[name], name, deleted_ids))

        def has_deleted_accounts(path: str) -> bool:
            stored_ids = spark.read.schema("user_id bigint").parquet(path)
            return not stored_ids.join(deleted_ids, "user_id", "left_semi").isEmpty()

        superseded_paths = (
            path for table in tables.values() for path in table.superseded_paths(kept=0)
        )
        if unerased_paths := list(filter(has_deleted_accounts, superseded_paths)):
            raise UnerasedVersionsError(unerased_paths)
    return tables


def summarize_stored_rows(tables: Mapping[str, VersionedTable]) -> DataFrame:
    """Return the user and visit fields per table and row id, with the row count as ``copies``."""
    dfs = (
        table.read()
        .withColumnsRenamed(
            {id_column(name): "row_id", FREE_TEXT_COLUMNS[name]: "free_text"}
        )
        .withColumn("source_table", lit(name))
        for name, table in tables.items()
    )
    value_cols = ["user_id", "reservation_date", "party_size", "status", "free_text"]
    counts = union_by_name(*dfs).groupBy("source_table", "row_id", *value_cols).count()
    return counts.select(
        "source_table", "row_id", col("count").alias("copies"), *value_cols
    )
