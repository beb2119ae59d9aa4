"""A replica of a source table, kept up to date from its change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from covercount.operators.changes import CHANGE_ORDER, DELETE, has_op
from covercount.sources.schemas import SCHEMAS, id_column
from covercount.storage.scratch import materialized
from covercount.storage.tables import KeyedTable


class Replica:
    """A replica of ``table`` under ``path``, optionally limited to its key and some ``columns``.

    Each row records the change that wrote it, and deleted rows are kept as tombstones. A change is
    applied only if it is newer than the stored row, so late and duplicate events need no special
    handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        columns: Sequence[str] | None = None,
    ) -> None:
        self.key = id_column(table)
        self._columns = (
            [self.key, *columns, "updated_at"] if columns else list(SCHEMAS[table])
        )
        schema = {name: SCHEMAS[table][name] for name in self._columns}
        metadata_schema = {"change_id": "bigint", "deleted": "boolean"}
        self.table = KeyedTable(spark, path, {**schema, **metadata_schema}, [self.key])

    @property
    def is_started(self) -> bool:
        """Whether the replica has a committed version."""
        return self.table.next_version() > 0

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the replica is already initialized."""
        if not self.is_started:
            self.table.replace(
                snapshot_df.selectExpr("*", "NULL AS change_id", "false AS deleted")
            )

    def read(self) -> DataFrame:
        """Read the current rows, excluding tombstones."""
        return self.table.read().where(~col("deleted")).select(*self._columns)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Apply inserts, updates and deletes atomically."""
        self.table.upsert(
            self.replacements(changes_df, version).select("row.*"), version=version
        )

    @contextmanager
    def merging(self, changes_df: DataFrame, version: int) -> Iterator[DataFrame]:
        """Like ``merge``, but first yield the ``replacements`` for updating derived tables."""
        with materialized(self.replacements(changes_df, version)) as replacements_df:
            yield replacements_df
            self.table.upsert(replacements_df.select("row.*"), version=version)

    def replacements(
        self, changes_df: DataFrame, version: int | None = None, per: Sequence[str] = ()
    ) -> DataFrame:
        """Return each key's latest change as ``row`` and its stored row as ``replaced``.

        ``per`` adds grouping columns to the key. Changes older than the row stored before
        ``version`` are dropped. On a timestamp tie, a change supersedes an initial snapshot row.
        """
        states_df = changes_df.withColumns(
            {"updated_at": col("changed_at"), "deleted": has_op(DELETE)}
        )
        row_struct = struct(*self.table.schema)
        latest_df = states_df.groupBy(self.key, *per).agg(
            max_by(row_struct, struct(*CHANGE_ORDER)).alias("row")
        )
        stored_df = self.table.read_matching(changes_df, self.key, before=version)
        joined_df = latest_df.join(
            stored_df.select(self.key, row_struct.alias("replaced")), self.key, "left"
        )
        return joined_df.where(_recency_key("row") > _recency_key("replaced"))


def _recency_key(struct_col: str) -> Column:
    """Build a sort key. Nulls sort first, so a missing or undated row is older than any change."""
    return struct(f"{struct_col}.updated_at", f"{struct_col}.change_id")
