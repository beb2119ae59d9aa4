"""Entry points that run each batch job on the extract in ``data_dir`` and return its output.

If ``output`` is omitted, jobs write to scratch space that lasts for the application's lifetime.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from covercount.plans.backfill import backfill_reports
from covercount.plans.erasure import write_erased_tables, summarize_stored_rows
from covercount.plans.mart import publish_mart
from covercount.plans.profiles import ProfileHistory
from covercount.plans.reservation_tables import merge_reservations, publish_successful
from covercount.plans.slot_dumps import SlotDumpTables
from covercount.plans.venue_reports import publish_venue_reports
from covercount.plans.visitor_ledger import restate_monthly_visitors
from covercount.sources.dump_lines import parse_capacities_leniently
from covercount.sources.extract import (
    EXTRACTED_AT,
    EXTRACTED_ON,
    Extract,
    read_table,
    read_tables,
)
from covercount.storage.scratch import new_scratch_path


def successful_reservations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the successful reservations as a table partitioned by month."""
    reservations = read_table(spark, data_dir, "reservations")
    return publish_successful(
        reservations, output or new_scratch_path(spark, "tables")
    ).read()


def booking_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish bookings enriched with slot, venue, user and calendar attributes for dashboards."""
    return publish_mart(
        Extract(spark, data_dir), output or new_scratch_path(spark, "tables")
    ).read()


def deleted_account_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Write the bookings and feeds without the ids, notes and profiles of deleted accounts."""
    output = output or new_scratch_path(spark, "tables")
    return summarize_stored_rows(
        write_erased_tables(Extract(spark, data_dir), output, extracted_at)
    )


def reservations_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a replica of the reservations table."""
    reservations, changes = read_tables(
        spark, data_dir, "reservations", "reservation_changes"
    )
    return merge_reservations(
        reservations, changes, output or new_scratch_path(spark, "tables")
    ).read()


def monthly_visitors_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Apply the change feed to the stored monthly totals and return each day's restated months."""
    reservations, changes = read_tables(
        spark, data_dir, "reservations", "reservation_changes"
    )
    output = output or new_scratch_path(spark, "ledger")
    return restate_monthly_visitors(
        reservations, extracted_at, changes, output
    ).restatements.read()


def profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the profile messages into an SCD Type 2 history of age group and gender."""
    profiles = ProfileHistory(spark, output or new_scratch_path(spark, "profiles"))
    profiles.load(read_table(spark, data_dir, "profile_updates"))
    return profiles.history.read()


def slot_dump_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the venues' slot dumps and return each line's parsed fields or rejection reason."""
    dumps = SlotDumpTables(spark, output or new_scratch_path(spark, "dumps"))
    dumps.load(read_table(spark, data_dir, "slot_dump_lines"))
    return dumps.outcomes()


def safe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dumps' capacity strings as numbers, defaulting to 0 for invalid values."""
    return parse_capacities_leniently(read_table(spark, data_dir, "slot_dump_lines"))
