"""Helpers for reading change feeds as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from covercount.session import is_local
from covercount.sources.extract import Extract
from covercount.sources.schemas import SCHEMAS, to_ddl
from covercount.storage.files import Folder
from covercount.storage.scratch import new_scratch_path

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Without a watermark, state is never evicted, so store it on disk and checkpoint it incrementally.
STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def read_feed(
    spark: SparkSession, landing_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of ``feed``."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[feed]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay_feed(extract: Extract, feed: str, batches: int = 3) -> DataFrame:
    """Replay an extract's change feed from the beginning in about ``batches`` micro-batches.

    Files are read in place. If there are fewer files than ``batches``, the feed is first rewritten
    as smaller files in a scratch directory.
    """
    spark = extract.spark
    feed_df = extract.read(feed)
    feed_dir = extract.path(feed)
    num_files = len(feed_df.inputFiles())
    if num_files < batches:
        feed_dir = new_scratch_path(spark, feed)
        feed_df.write.option(
            "maxRecordsPerFile", ceil(feed_df.count() / batches)
        ).parquet(feed_dir)
        num_files = len(Folder(spark, feed_dir).names("part-*"))
    return read_feed(spark, feed_dir, feed, ceil(num_files / batches))


def for_each_version(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], output: str
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its table version.

    Versions start at 1 because version 0 is the initial state. The batch is cached during the
    call, so it is read only once even if ``process_batch`` reuses it.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id + 1)
        finally:
            batch_df.unpersist()

    return with_checkpoint(
        stream_df.writeStream.foreachBatch(process_cached_batch), output
    )


def with_checkpoint(writer: DataStreamWriter, output: str) -> DataStreamWriter:
    """Store the checkpoint alongside the job's tables, since neither is valid without the other."""
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    every: str | None = None,
    rocksdb_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if it is omitted.

    ``STATE_SETTINGS`` apply only to this query and never override explicit session settings. The
    same holds for ``rocksdb_settings``, which are ignored if the session uses another state store.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Every partition commits state in every batch, so the default of 200 is wasteful locally.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        if (
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
            == _ROCKSDB_PROVIDER
        ):
            settings.update(rocksdb_settings or {})
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            return writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
