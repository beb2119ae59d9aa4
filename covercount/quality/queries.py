"""Entry points for running data quality checks on the extract in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from covercount.operators.joins import union_by_name
from covercount.quality import bookings, consistency, feeds, profiling, validation
from covercount.sources.extract import (
    EXTRACTED_AT,
    FEEDS_STARTED_AT,
    Extract,
    read_table,
    read_tables,
)
from covercount.storage.scratch import new_scratch_path

_FEEDS = {"reservation_slots": "slot_changes", "reservations": "reservation_changes"}
_LABEL_COLUMNS = {
    "reservation_slots": ("status",),
    "reservations": ("status", "channel"),
    "users": ("age_group", "gender"),
}


def source_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the rows that violate each rule and write their IDs to a quarantine table."""
    extract = Extract(spark, data_dir)
    tables = {
        name: extract.read_as_stored(name) for name in validation.REQUIRED_COLUMNS
    }
    quarantine = validation.quarantine_table(
        spark, output or new_scratch_path(spark, "validation")
    )
    return validation.validate_sources(tables, quarantine)


def reservation_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations that reference a missing user, slot or venue, or do not match their slot."""
    tables = read_tables(
        spark, data_dir, "reservations", "reservation_slots", "users", "venues"
    )
    return consistency.find_referential_violations(*tables)


def capacity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots whose seat counter does not match their bookings."""
    slots, reservations = read_tables(
        spark, data_dir, "reservation_slots", "reservations"
    )
    return consistency.find_counter_mismatches(slots, reservations)


def double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bookings submitted in quick succession."""
    return bookings.double_submits(read_table(spark, data_dir, "reservations"))


def overbooking_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that exceed slot capacity so staff can contact the guests."""
    reservations, slots = read_tables(
        spark, data_dir, "reservations", "reservation_slots"
    )
    return bookings.find_overbooked_reservations(reservations, slots)


def corrected_monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how double submits, negative sizes and misspelt statuses affect each monthly total."""
    return bookings.compute_corrected_monthly_visitors(
        read_table(spark, data_dir, "reservations")
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics on late, duplicate and out-of-order events in both change feeds."""
    return feeds.compute_feed_lateness(
        *read_tables(spark, data_dir, "reservation_changes", "slot_changes")
    )


def feed_gaps(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = FEEDS_STARTED_AT,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Find slots and reservations that differ between the extract and the change feed."""
    gaps = (
        feeds.find_feed_gaps(
            *read_tables(spark, data_dir, table, feed), table, started_at, extracted_at
        )
        for table, feed in _FEEDS.items()
    )
    return union_by_name(*gaps)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value in the label columns with its share of the table's rows."""
    shares = (
        profiling.compute_value_frequencies(
            read_table(spark, data_dir, table), table, columns
        )
        for table, columns in _LABEL_COLUMNS.items()
    )
    return union_by_name(*shares)


def label_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published age and gender shares with their unrounded values."""
    return profiling.audit_label_rounding(read_table(spark, data_dir, "users"))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column null counts and approximate distinct counts for the report's source tables."""
    profiles = (
        profiling.profile_columns(read_table(spark, data_dir, table), table)
        for table in ("reservation_slots", "reservations", "users")
    )
    return union_by_name(*profiles)
