"""Query entry points that run each analysis on the extract in ``data_dir``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from covercount.analytics import (
    alternatives,
    cancellations,
    demand_patterns,
    demographics,
    estimates,
    loyalty,
    networks,
    seating,
    sellouts,
    venue_trends,
)
from covercount.sources.extract import (
    EXTRACTED_AT,
    EXTRACTED_ON,
    read_table,
    read_tables,
)


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand measures by month, weekday and hour, with all subtotals."""
    return demand_patterns.demand_cube(read_table(spark, data_dir, "reservation_slots"))


def region_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up seat capacity, booked visitors and refused visitors by region and category."""
    tables = read_tables(spark, data_dir, "venues", "reservation_slots", "reservations")
    return demand_patterns.roll_up_region_demand(*tables)


def venue_best_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's top three (weekday, time) pairs by preference score."""
    return demand_patterns.venue_best_times(
        read_table(spark, data_dir, "reservation_slots")
    )


def holiday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand on holidays and holiday eves with ordinary days of the same weekday."""
    tables = read_tables(spark, data_dir, "reservation_slots", "holidays")
    return demand_patterns.compute_holiday_demand(*tables)


def sellout_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of minutes to sellout, by time of day."""
    return sellouts.compute_sellout_percentiles(
        read_table(spark, data_dir, "reservation_slots")
    )


def logged_sellout_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each slot's actual sellout timestamp from its change log."""
    return sellouts.extract_sellout_times(read_table(spark, data_dir, "slot_changes"))


def sellout_survival(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACTED_AT
) -> DataFrame:
    """Estimate the probability that a slot is still bookable, by weekday and hours since opening."""
    return sellouts.estimate_survival_curve(
        read_table(spark, data_dir, "reservation_slots"), now
    )


def sellout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly time slots that sold out for at least three consecutive weeks."""
    return sellouts.find_sellout_streaks(
        read_table(spark, data_dir, "reservation_slots")
    )


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping bookings by the same user, which may indicate hoarding."""
    tables = read_tables(spark, data_dir, "reservations", "reservation_slots", "venues")
    return seating.find_overlapping_visits(seating.visits(*tables))


def peak_seats_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each venue's daily peak seat usage and when it occurred."""
    tables = read_tables(spark, data_dir, "reservations", "reservation_slots", "venues")
    return seating.peak_seats(seating.visits(*tables))


def cancellation_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking outcomes by channel and lead time bucket."""
    return cancellations.aggregate_outcomes_by_lead_time(
        read_table(spark, data_dir, "reservations")
    )


def cancelled_seat_resale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon each cancelled slot was resold."""
    return cancellations.find_seat_resales(read_table(spark, data_dir, "reservations"))


def refusal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each venue's refusals by outcome: booked the same venue, booked elsewhere or lost."""
    return cancellations.compute_refusal_recovery(
        read_table(spark, data_dir, "reservations")
    )


def refused_booking_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest alternative slot that was available when each booking was refused."""
    change_feeds = read_tables(spark, data_dir, "reservation_changes", "slot_changes")
    return alternatives.find_alternative_slots(*change_feeds)


def rebooking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rebooking to its original reservation."""
    return cancellations.resolve_rebooking_chains(
        read_table(spark, data_dir, "reservations")
    )


def booking_pace(
    spark: SparkSession, data_dir: str, today: date = EXTRACTED_ON
) -> DataFrame:
    """Compute each venue's cumulative share of visitors booked, by days before the visit."""
    return venue_trends.compute_booking_pace(
        read_table(spark, data_dir, "reservations"), today
    )


def venue_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's monthly visitors, rank and month-over-month and year-over-year growth."""
    return venue_trends.compute_monthly_growth(
        read_table(spark, data_dir, "reservations")
    )


def rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's daily visitors with rolling totals and distinct guest counts."""
    return venue_trends.rolling_visitors(read_table(spark, data_dir, "reservations"))


def visitor_anomalies(
    spark: SparkSession, data_dir: str, today: date = EXTRACTED_ON
) -> DataFrame:
    """Detect days on which a venue's visitor count was unusually high or low."""
    return venue_trends.detect_visitor_anomalies(
        read_table(spark, data_dir, "reservations"), today
    )


def visitor_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age and gender segment's share of users and share of bookings."""
    tables = read_tables(spark, data_dir, "users", "reservations")
    return demographics.compute_visitor_demographics(*tables)


def segment_hour_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reservation hour preferences for each age and gender segment."""
    tables = read_tables(spark, data_dir, "reservations", "users", "reservation_slots")
    return demographics.compute_segment_hour_preference(*tables)


def visitors_by_age_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly visitors by the user's age group as of booking time."""
    tables = read_tables(spark, data_dir, "reservations", "profile_updates", "users")
    return demographics.count_visitors_by_age_at_booking(*tables)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time guests."""
    return loyalty.compute_cohort_retention(read_table(spark, data_dir, "reservations"))


def customer_loyalty(
    spark: SparkSession, data_dir: str, today: date = EXTRACTED_ON
) -> DataFrame:
    """Compute each guest's recency, frequency and volume, graded against all guests."""
    return loyalty.compute_customer_loyalty(
        read_table(spark, data_dir, "reservations"), today
    )


def venue_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venue pairs that share guests, to suggest alternatives when one is sold out."""
    return networks.compute_venue_affinity(read_table(spark, data_dir, "reservations"))


def venue_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's PageRank over the transitions between guests' consecutive visits."""
    return networks.compute_venue_pagerank(read_table(spark, data_dir, "reservations"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share phones or devices and may belong to the same customer."""
    return networks.find_linked_accounts(read_table(spark, data_dir, "users"))


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guest counts by venue and month, with all subtotals."""
    return estimates.estimate_distinct_guests(
        read_table(spark, data_dir, "reservations")
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking lead time quantiles per month and channel."""
    tables = read_tables(spark, data_dir, "reservations", "reservation_slots")
    return estimates.estimate_lead_time_quantiles(*tables)


def approx_heavy_bookers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with an outsized share of booking attempts, such as agencies and bots."""
    return estimates.find_heavy_hitter_accounts(
        read_table(spark, data_dir, "reservations")
    )
