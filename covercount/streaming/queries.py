"""Run each streaming job to completion on the change feed recorded in ``data_dir``.

Each query replays the feed in several micro-batches and returns the job's result table, which is
stored in a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covercount.sources.extract import Extract
from covercount.storage.scratch import new_scratch_path
from covercount.streaming.feeds import replay_feed
from covercount.streaming.jobs import JOBS, StreamJob


def stream_monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly visitor totals after applying all changes."""
    return _replay_job(JOBS["monthly_visitors"], Extract(spark, data_dir))


def stream_slot_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current remaining capacity and status of each slot."""
    return _replay_job(JOBS["slot_availability"], Extract(spark, data_dir))


def stream_time_slot_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand scores by time of day for the slots seen in the feed."""
    return _replay_job(JOBS["time_slot_preference"], Extract(spark, data_dir))


def stream_booking_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking attempts, failures and cancellations per channel in one-hour sliding windows."""
    return _replay_job(JOBS["booking_activity"], Extract(spark, data_dir))


def stream_sellout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events in which a slot sold out or reopened."""
    return _replay_job(JOBS["sellout_alerts"], Extract(spark, data_dir))


def stream_booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's booking attempts and return the sessions with their outcomes."""
    return _replay_job(JOBS["booking_sessions"], Extract(spark, data_dir))


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new bookings joined to cancellations that followed within one hour."""
    return _replay_job(JOBS["quick_cancellations"], Extract(spark, data_dir))


def _replay_job(job: StreamJob, extract: Extract) -> DataFrame:
    output = new_scratch_path(extract.spark, "stream")
    job.start(replay_feed(extract, job.feed), output, extract).awaitTermination()
    return job.read(extract.spark, output)
