"""Entry points for running report queries on the extract in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from covercount.report import customers, demand, visitors
from covercount.sources.extract import EXTRACTED_AT, Extract, read_table, read_tables


def time_slot_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy, sold-out rate and preference score for each time of day."""
    return demand.time_slot_preference(read_table(spark, data_dir, "reservation_slots"))


def weekday_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy, sold-out rate and preference score for each weekday."""
    return demand.compute_weekday_preference(
        read_table(spark, data_dir, "reservation_slots")
    )


def slot_demand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all demand measures per venue, including the sell-out speed omitted from the report."""
    return demand.compute_demand(
        read_table(spark, data_dir, "reservation_slots"), "venue_id"
    )


def slot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand measures per slot."""
    return demand.slot_scores(read_table(spark, data_dir, "reservation_slots"))


def slot_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's hour, month and weekday labels and its start time."""
    return demand.slot_calendar_keys(read_table(spark, data_dir, "reservation_slots"))


def monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total booked visitors per calendar month."""
    return visitors.monthly_visitors(read_table(spark, data_dir, "reservations"))


def party_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the party size distribution of successful reservations."""
    return visitors.compute_party_size_distribution(
        read_table(spark, data_dir, "reservations")
    )


def avg_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean party size of successful reservations."""
    return visitors.avg_party_size(read_table(spark, data_dir, "reservations"))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each user's age group and gender to the report's labels."""
    return customers.clean_users(read_table(spark, data_dir, "users"))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of registered users by age group."""
    return customers.compute_distribution(
        read_table(spark, data_dir, "users"), "age_group"
    )


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of registered users by gender."""
    return customers.compute_distribution(
        read_table(spark, data_dir, "users"), "gender"
    )
