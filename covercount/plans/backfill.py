"""Backfill reports for past run dates with a single scan of the source tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, greatest, lit, sequence, split

from covercount.report import demand
from covercount.report.archive import ReportArchive
from covercount.report.document import (
    ReportTables,
    Tallies,
    assemble,
    tally,
    time_stamp,
)
from covercount.sources.schemas import Source

log = logging.getLogger(__name__)


def backfill_reports(
    source: Source, output: str, start_date: date, end_date: date
) -> list[str]:
    """Publish the missing reports in the inclusive date range and return their names.

    Each report is published atomically, so an interrupted backfill is safe to rerun.
    """
    if end_date < start_date:
        raise ValueError(
            f"the last run date {end_date} lies before the first, {start_date}"
        )
    archive = ReportArchive(source.spark, output)
    run_dates = {
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    }
    missing_dates = sorted(run_dates.difference(archive.dates()))
    log.info("%d of %d reports are missing", len(missing_dates), len(run_dates))
    if not missing_dates:
        return []
    return archive.publish(
        build_backfill_documents(ReportTables.read(source), missing_dates)
    )


def build_backfill_documents(
    tables: ReportTables, run_dates: Sequence[date]
) -> DataFrame:
    """Build a report document for each ``run_date`` from the rows created before that date.

    Rows contribute their current values. Each row is aggregated once, under the first run date that
    includes it, and only the aggregates are replicated to later dates.
    """
    start_date = min(run_dates)
    end_date = max(run_dates)
    first_seen = greatest(date_add(col("created_at").cast("date"), 1), lit(start_date))
    dated_tables = (
        table.withColumn("run_date", first_seen).where(first_seen <= end_date)
        for table in tables
    )
    daily = tally(ReportTables(*dated_tables), by=["run_date"])
    cumulative = Tallies(
        _accumulate_counters(daily.slots, demand.SUMMED_COUNTERS, end_date),
        _accumulate_counters(daily.bookings, ["bookings"], end_date),
        _accumulate_counters(daily.spellings, ["user_count"], end_date),
    )
    date_array = split(lit(" ".join(map(date.isoformat, run_dates))), " ").cast(
        "array<date>"
    )
    run_dates_df = tables.users.sparkSession.tvf.explode(date_array).toDF("run_date")
    return assemble(cumulative, time_stamp(col("run_date")), run_dates_df)


def _accumulate_counters(
    daily: DataFrame, counters: Sequence[str], end_date: date
) -> DataFrame:
    """Compute cumulative sums of ``counters`` for each run date through ``end_date``."""
    keys = [name for name in daily.columns if name not in counters]
    return (
        daily.withColumn("run_date", explode(sequence("run_date", lit(end_date))))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in counters))
    )
