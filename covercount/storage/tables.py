"""Versioned output tables that failed or retried runs cannot corrupt.

Spark's file sources have no ``MERGE``, and overwriting empties a table before the new rows exist.
Here every write is an ordinary Spark write to a new versioned subdirectory, which is committed once
Spark creates its ``_SUCCESS`` marker. Nothing is overwritten.

A table supports one writer instance at a time. From its first write on, the writer tracks the
subdirectories in memory instead of listing them, so write cost does not grow with table history. It
also deletes its own superseded writes after the retention limit. Writes from earlier runs are never
deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from covercount.operators.joins import broadcast_if_small, skew_safe_join, union_by_name
from covercount.sources.schemas import Schema, to_ddl
from covercount.storage.files import Folder

# Compaction writes a new snapshot once the deltas reach this fraction of the old snapshot's size.
REWRITE_AT_SHARE = 0.25

# Number of past versions retained so that in-flight queries can still read them.
KEPT_VERSIONS = 60

_VERSION, _REMOVED = "_version", "_removed"


class _TableWrite(NamedTuple):
    """One subdirectory: a full snapshot, or a delta on top of version ``after``.

    If a version has several attempts, the last committed one is used.
    """

    version: int
    attempt: int
    after: int | None

    @classmethod
    def parse(cls, name: str) -> _TableWrite:
        version, attempt, suffix = name.removeprefix("v").split("-")
        after = None if suffix == "full" else int(suffix.removeprefix("after"))
        return cls(int(version), int(attempt), after)

    @property
    def name(self) -> str:
        suffix = "full" if self.after is None else f"after{self.after}"
        return f"v{self.version:08d}-{self.attempt}-{suffix}"


class VersionedTable:
    """A table whose contents are replaced atomically; readers see the old rows or the new ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._file_format = file_format
        self._folder = Folder(spark, path)
        self._tracked: list[_TableWrite] | None = None
        self._finished: set[_TableWrite] = set()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        live_writes = self._live_writes()
        return live_writes[0].version + 1 if live_writes else 0

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``. Pass ``version`` to make retries idempotent."""
        self._write(
            df, self.schema, self.next_version() if version is None else version
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those from ``before`` a version; empty if none exist yet."""
        return self._scan(self._live_writes(before), self.schema)

    def superseded_paths(self, kept: int = 1) -> list[str]:
        """List subdirectories not needed by the latest version or the ``kept`` versions before it.

        A retry of the latest version reads from the previous one.
        """
        latest_version = self.next_version() - 1
        retained_writes = {
            write
            for age in range(kept + 1)
            for write in self._live_writes(latest_version + 1 - age)
        }
        older_writes = (
            write for write in self._listed_writes() if write.version < latest_version
        )
        return [
            f"{self.path}/{write.name}"
            for write in older_writes
            if write not in retained_writes
        ]

    def _listed_writes(self) -> list[_TableWrite]:
        return sorted(
            map(_TableWrite.parse, self._folder.names("v[0-9]*-*-*")), reverse=True
        )

    def _is_finished(self, write: _TableWrite) -> bool:
        if write not in self._finished and self._folder.contains(
            f"{write.name}/_SUCCESS"
        ):
            self._finished.add(write)
        return write in self._finished

    def _live_writes(self, before: int | None = None) -> list[_TableWrite]:
        """Return the committed writes that make up the table, from the latest to its snapshot."""
        live_writes: list[_TableWrite] = []
        for write in self._listed_writes() if self._tracked is None else self._tracked:
            if (before is None or write.version < before) and self._is_finished(write):
                live_writes.append(write)
                if write.after is None:
                    break
                before = write.after + 1
        return live_writes

    def _write(
        self, df: DataFrame, schema: Schema, version: int, after: int | None = None
    ) -> None:
        if self._tracked is None:
            self._tracked = self._listed_writes()
        if version < self.next_version() - 1:
            raise ValueError(
                f"{self.path} is past version {version}; was a checkpoint lost?"
            )
        attempts = [
            write.attempt for write in self._tracked if write.version == version
        ]
        write = _TableWrite(version, max(attempts, default=0) + 1, after)
        self._folder.claim(write.name)
        self._tracked = sorted([write, *self._tracked], reverse=True)
        (
            df.selectExpr(
                *(f"CAST(`{name}` AS {schema[name]}) AS `{name}`" for name in schema)
            )
            .write.format(self._file_format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .option("ignoreNullFields", "false")
            .partitionBy(*self._partition_by)
            .save(f"{self.path}/{write.name}")
        )
        self._finished.add(write)
        self._retire(before=version - KEPT_VERSIONS)

    def _retire(self, before: int) -> None:
        """Expire writes unused from version ``before`` on, deleting those this instance made."""
        retained_writes = set(self._live_writes(before))
        expired_writes = {
            write for write in self._tracked if write.version < before
        } - retained_writes
        self._tracked = [
            write for write in self._tracked if write not in expired_writes
        ]
        self._finished -= expired_writes
        for write in expired_writes:
            self._folder.release(write.name)

    def _scan(self, writes: Sequence[_TableWrite], schema: Schema) -> DataFrame:
        if not writes:
            null_exprs = (
                f"CAST(NULL AS {schema[name]}) AS `{name}`" for name in schema
            )
            return self.spark.range(1).selectExpr(*null_exprs).where(lit(False))
        paths = [f"{self.path}/{write.name}" for write in writes]
        return self.spark.read.load(paths, self._file_format, to_ddl(schema)).select(
            *schema
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads merge the deltas with the latest snapshot. Once ``compact_after`` deltas accumulate, they
    are compacted into one; the snapshot is rewritten only when they are large enough to justify it.
    Compacted rows are sorted by ``cluster_by`` to enable data skipping on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        compact_after: int = 30,
        cluster_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._compact_after = compact_after
        self._cluster_by = cluster_by
        self._change_schema = {**schema, _VERSION: "bigint", _REMOVED: "boolean"}

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        remove_if: Column | bool = False,
    ) -> None:
        """Upsert ``df`` atomically, deleting the keys of rows that match ``remove_if``."""
        version = self.next_version() if version is None else version
        changes_df = df.withColumns({_VERSION: lit(version), _REMOVED: lit(remove_if)})
        previous_writes = self._live_writes(before=version)
        if not previous_writes:
            self.replace(self._clustered(self._existing(changes_df)), version)
            return
        self._write(
            changes_df, self._change_schema, version, previous_writes[0].version
        )
        if len(previous_writes) >= self._compact_after:
            self._compact(version)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose keys are not in the table yet."""
        self.upsert(
            skew_safe_join(df, self.read().select(*self.keys), self.keys, "left_anti")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those from ``before`` a version; empty if none exist yet."""
        live_writes = self._live_writes(before)
        snapshot_df = self._scan(live_writes[-1:], self.schema)
        if len(live_writes) < 2:
            return snapshot_df
        changes_df = self._scan(live_writes[:-1], self._change_schema)
        row_count, is_in_range = _get_count_and_range_filter(changes_df, self.keys[0])
        is_candidate = is_in_range | col(self.keys[0]).isNull()
        candidates_df = snapshot_df.where(is_candidate)
        out_of_range_df = snapshot_df.where(~is_candidate.eqNullSafe(True))
        changed_keys_df = broadcast_if_small(changes_df.select(*self.keys), row_count)
        unchanged_df = skew_safe_join(
            candidates_df, changed_keys_df, self.keys, "left_anti"
        )
        return union_by_name(
            out_of_range_df, unchanged_df, self._existing(self._newest(changes_df))
        )

    def read_matching(
        self,
        lookup_df: DataFrame,
        key_col: str,
        before: int | None = None,
        where: Column | bool = True,
    ) -> DataFrame:
        """Read the rows whose ``key_col``, one of the table's keys, has a match in ``lookup_df``.

        ``where`` filters the scan further. Once it holds for a key, it must hold for every later
        upsert of that key, including deletes.
        """
        row_count, is_in_range = _get_count_and_range_filter(lookup_df, key_col)
        stored_df = self._scan(self._live_writes(before), self._change_schema)
        candidates_df = stored_df.where(is_in_range & where)
        lookup_keys_df = broadcast_if_small(
            lookup_df.select(key_col).distinct(), row_count
        )
        return self._existing(
            self._newest(
                skew_safe_join(candidates_df, lookup_keys_df, [key_col], "left_semi")
            )
        )

    def _compact(self, version: int) -> None:
        *deltas, snapshot = self._live_writes(before=version + 1)
        delta_bytes = sum(self._folder.size(write.name) for write in deltas)
        if delta_bytes >= self._folder.size(snapshot.name) * REWRITE_AT_SHARE:
            self.replace(self._clustered(self.read(before=version + 1)), version)
        else:
            compacted_df = self._newest(self._scan(deltas, self._change_schema))
            self._write(
                self._clustered(compacted_df),
                self._change_schema,
                version,
                snapshot.version,
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self._cluster_by) if self._cluster_by else df

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Snapshot rows have a null version, which sorts first."""
        latest_row = max_by(struct(*self._change_schema), struct(_VERSION))
        return df.groupBy(*self.keys).agg(latest_row.alias("_row")).select("_row.*")

    def _existing(self, df: DataFrame) -> DataFrame:
        return df.where(~col(_REMOVED).eqNullSafe(True)).select(*self.schema)


def _get_count_and_range_filter(df: DataFrame, column: str) -> tuple[int, Column]:
    """Return the row count of ``df`` and a filter for the min/max range of its ``column``.

    Changes cluster on recent IDs, so this keeps most of a large table out of the joins. The filter
    is pushed down to the Parquet scan, which then skips whole row groups. The bounds are collected
    as strings to avoid time zone conversion.
    """
    bound_exprs = (agg_fn(column).cast("string") for agg_fn in (F.min, F.max))
    row_count, *bounds = df.agg(count("*"), *bound_exprs).first()
    lower_bound, upper_bound = (
        lit(bound).cast(df.schema[column].dataType) for bound in bounds
    )
    return row_count, col(column).between(lower_bound, upper_bound)
