"""Scratch storage in the cluster's shared directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from covercount.session import is_local
from covercount.storage.files import Folder

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_temp_dir = Folder(spark, tempfile.gettempdir())
    sc.setCheckpointDir(local_temp_dir.new_temporary_folder("covercount"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the checkpoint directory, cleaned up when the application exits."""
    temp_dir = Folder(spark, get_checkpoint_dir(spark)).new_temporary_folder(
        "covercount"
    )
    return f"{temp_dir}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint``, but the table is compressed, supports column
    pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


class Workspace:
    """Manages the scratch tables for one job's steps. Create one with ``open_workspace``."""

    def __init__(self, shared_dir: Folder) -> None:
        self._shared = shared_dir
        self._tables: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table that is retained until ``free`` or ``close``."""
        with ExitStack() as cleanup:
            staging_dir = cleanup.enter_context(self._shared.staging_area())
            table = _write_and_read(rows, f"{self._shared.path}/{staging_dir}/table")
            self._tables[table] = cleanup.pop_all()
        return table

    def store_measured(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Store ``rows`` and return the table and global aggregates observed during the write."""
        observation = Observation()
        metrics = (
            aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
        )
        return self.store(rows.observe(observation, *metrics)), list(
            observation.get.values()
        )

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Store ``rows`` and return the table and its row count."""
        table, (row_count,) = self.store_measured(rows, count("*"))
        return table, row_count

    def free(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables. They must not be read afterwards."""
        for table in tables:
            self._tables.pop(table).close()

    def close(self) -> None:
        """Delete all remaining scratch tables."""
        self.free(*self._tables)


def open_workspace(spark: SparkSession) -> closing[Workspace]:
    """Open a ``Workspace`` scoped to a ``with`` block. Use ``materialize`` for longer-lived data."""
    return closing(Workspace(Folder(spark, get_checkpoint_dir(spark))))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the table on block exit, for jobs that run indefinitely."""
    with open_workspace(rows.sparkSession) as workspace:
        yield workspace.store(rows)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files after each action instead of at garbage collection.

    A job that materializes each step then only needs enough disk space for its largest step.
    """
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
