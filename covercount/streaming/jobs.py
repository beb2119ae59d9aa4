"""Registry of streaming jobs and their inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from covercount.sources.schemas import Source
from covercount.streaming import (
    booking_activity,
    booking_sessions,
    feeds,
    monthly_visitors,
    quick_cancellations,
    sellout_alerts,
    slot_availability,
    time_slot_preference,
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: its module, input ``feed`` and optional initial snapshot table."""

    module: ModuleType
    feed: str
    starts_from: str | None = None
    rocksdb_settings: Mapping[str, str] | None = None

    def start(
        self,
        changes_df: DataFrame,
        output: str,
        source: Source | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. The ``output`` directory must not be shared with other jobs."""
        if self.starts_from and source is None:
            raise ValueError(
                f"missing setting: a source to read {self.starts_from} from"
            )
        snapshot_dfs = [source.read(self.starts_from)] if self.starts_from else []
        writer = self.module.writer(changes_df, output, *snapshot_dfs)
        return feeds.start(
            changes_df.sparkSession, writer, every, self.rocksdb_settings
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the job's result as of the last completed micro-batch."""
        return self.module.read(spark, output)


JOBS = {
    "monthly_visitors": StreamJob(
        monthly_visitors, "reservation_changes", "reservations"
    ),
    "slot_availability": StreamJob(
        slot_availability, "slot_changes", "reservation_slots"
    ),
    "time_slot_preference": StreamJob(time_slot_preference, "slot_changes"),
    "booking_activity": StreamJob(booking_activity, "reservation_changes"),
    "sellout_alerts": StreamJob(sellout_alerts, "slot_changes"),
    "booking_sessions": StreamJob(booking_sessions, "reservation_changes"),
    "quick_cancellations": StreamJob(
        quick_cancellations,
        "reservation_changes",
        rocksdb_settings=quick_cancellations.ROCKSDB_SETTINGS,
    ),
}
