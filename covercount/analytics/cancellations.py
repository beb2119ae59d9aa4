"""Outcome analysis for refused, cancelled and rebooked reservations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    nvl2,
    try_divide,
    when,
)

from covercount.functions.basics import known
from covercount.functions.calendar import lead_days, minutes_between
from covercount.functions.status import CANCELLED, FAILED, SUCCESS, has_status
from covercount.operators.asof import join_next
from covercount.operators.chains import find_roots
from covercount.report.visitors import successful

# Inclusive upper bound in days for each lead time bucket. Longer lead times map to "15_plus".
LEAD_TIME_BUCKETS = {"after_visit": -1, "same_day": 0, "1_3": 3, "4_7": 7, "8_14": 14}


def lead_band() -> Column:
    """Return the reservation's lead time bucket, or ``unknown`` if the lead time is null."""
    days = lead_days()
    bucket = when(days.isNull(), "unknown")
    for label, max_days in LEAD_TIME_BUCKETS.items():
        bucket = bucket.when(days <= max_days, label)
    return bucket.otherwise("15_plus")


def aggregate_outcomes_by_lead_time(reservations: DataFrame) -> DataFrame:
    """Count outcomes by channel and lead time bucket.

    ``cancel_rate`` is a percentage of accepted (successful or cancelled) bookings.
    """
    n_successful, n_cancelled, n_failed = map(
        count_if, map(has_status, (SUCCESS, CANCELLED, FAILED))
    )
    return reservations.groupBy("channel", lead_band().alias("lead_band")).agg(
        n_successful.alias("successful"),
        n_cancelled.alias("cancelled"),
        n_failed.alias("failed"),
        (count("*") - n_successful - n_cancelled - n_failed).alias("other"),
        try_divide(n_cancelled * 100, n_successful + n_cancelled).alias("cancel_rate"),
    )


def find_seat_resales(reservations: DataFrame) -> DataFrame:
    """Match each cancellation to the next successful booking of the same slot, if any."""
    cancellations = reservations.where(
        has_status(CANCELLED) & known("slot_id", "updated_at")
    )
    bookings = successful(reservations)
    resales = join_next(
        cancellations.select(
            "reservation_id", "slot_id", col("updated_at").alias("at")
        ),
        bookings.select("reservation_id", "slot_id", col("created_at").alias("at")),
        key="slot_id",
        time="at",
        tie="reservation_id",
    )
    return resales.select(
        "reservation_id",
        "slot_id",
        col("at").alias("cancelled_at"),
        col("match.reservation_id").alias("next_reservation_id"),
        minutes_between(col("at"), col("match.at")).alias("minutes_to_resale"),
    )


def compute_refusal_recovery(
    reservations: DataFrame, within: timedelta = timedelta(days=1)
) -> DataFrame:
    """Count each venue's refusals by outcome: booked the same venue, booked elsewhere or lost.

    The outcome is based on the user's next successful booking ``within`` the given time window.
    """
    attempts = reservations.where(known("user_id", "venue_id", "created_at"))
    columns = ["user_id", "created_at", "reservation_id", "venue_id"]
    refusals, bookings = (
        attempts.where(has_status(s)).select(*columns) for s in (FAILED, SUCCESS)
    )
    is_in_window = col("match.created_at") - col("created_at") <= lit(within)
    is_same_venue = col("match.venue_id") == col("venue_id")
    return (
        join_next(
            refusals, bookings, key="user_id", time="created_at", tie="reservation_id"
        )
        .groupBy("venue_id")
        .agg(
            count("*").alias("refusals"),
            count_if(is_in_window & is_same_venue).alias("kept"),
            count_if(is_in_window & ~is_same_venue).alias("went_elsewhere"),
            (count("*") - count_if(is_in_window)).alias("lost"),
        )
    )


def resolve_rebooking_chains(reservations: DataFrame) -> DataFrame:
    """Resolve each rebooking to the root of its chain. Cycles have no root and are flagged.

    A root is a booking with no predecessor, or whose predecessor has been deleted.
    """
    rebookings = reservations.where(known("rebooked_from"))
    edges = rebookings.selectExpr("reservation_id AS node", "rebooked_from AS parent")
    existing_ids = reservations.selectExpr("reservation_id AS parent")
    roots = find_roots(edges.join(existing_ids, "parent", "left_semi"))
    resolved = rebookings.join(
        roots, col("reservation_id") == col("node"), "left"
    ).select(
        "reservation_id",
        "reservation_date",
        nvl2("node", "root", "reservation_id").alias("root_id"),
        nvl2("node", "hops", lit(0)).cast("int").alias("moves"),
    )
    root_dates = reservations.selectExpr(
        "reservation_id AS root_id", "reservation_date AS root_date"
    )
    return resolved.join(root_dates, "root_id", "left").select(
        "reservation_id",
        "root_id",
        "moves",
        datediff("reservation_date", "root_date").alias("days_postponed"),
        col("root_id").isNull().alias("looped"),
    )
