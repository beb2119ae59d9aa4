"""Daily per-venue reports, built for all venues in a single job."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from covercount.functions.calendar import wall_clock
from covercount.report.document import ReportTables, assemble, tally, time_stamp
from covercount.report.layout import DOCUMENT_SCHEMA
from covercount.report.visitors import successful
from covercount.sources.schemas import Source
from covercount.storage.tables import VersionedTable


def build_venue_documents(
    venues: DataFrame, tables: ReportTables, run_time: datetime
) -> DataFrame:
    """Build one report document per venue.

    A venue's customers are the distinct users with a successful reservation at that venue.
    """
    venue_users = (
        successful(tables.reservations, "venue_id")
        .select("venue_id", "user_id")
        .distinct()
    )
    venue_aggregates = tally(
        tables._replace(users=venue_users.join(tables.users, "user_id")), ["venue_id"]
    )
    return assemble(
        venue_aggregates, time_stamp(wall_clock(run_time)), venues.select("venue_id")
    )


def venue_report_table(
    spark: SparkSession, output: str, run_date: date
) -> VersionedTable:
    """Return the venue report table for ``run_date``.

    Uses JSON Lines rather than one file per venue to avoid the small files problem.
    """
    schema = {"venue_id": "bigint", **DOCUMENT_SCHEMA}
    return VersionedTable(
        spark, f"{output}/venue_reports/{run_date}", schema, file_format="json"
    )


def publish_venue_reports(
    source: Source, output: str, run_time: datetime
) -> VersionedTable:
    """Write all venue reports for the run date, overwriting any earlier run for that date."""
    table = venue_report_table(source.spark, output, run_time.date())
    table.replace(
        build_venue_documents(
            source.read("venues"), ReportTables.read(source), run_time
        )
    )
    return table
