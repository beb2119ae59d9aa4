"""Checks for duplicate, over-capacity and otherwise invalid successful bookings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from covercount.functions.basics import known, sum_or_zero
from covercount.functions.calendar import month_label, month_start, seconds_between
from covercount.functions.labels import strip_white_space
from covercount.functions.status import SUCCESS, has_status, collate_case_insensitive
from covercount.operators.joins import skew_safe_join
from covercount.operators.ordered import (
    OrderedGroups,
    last_non_null,
    previous,
    running_sum,
)
from covercount.report.visitors import successful
from covercount.storage.scratch import materialize


def double_submits(
    reservations: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return duplicate bookings (same user, slot and party size) with the original booking's ID.

    Bookings are sessionized: a session continues while each is within ``max_gap`` of the previous
    one, and its first booking is the original.
    """
    dedup_keys = ["user_id", "slot_id", "party_size"]
    order_cols = ["created_at", "reservation_id"]
    bookings = successful(reservations, "user_id", "slot_id", "created_at").select(
        *dedup_keys, *order_cols
    )
    gap = col("created_at") - col("previous_at")
    is_session_start = gap.isNull() | (gap > lit(max_gap))
    sessions = (
        OrderedGroups.of(bookings, dedup_keys, order_cols)
        .scan(previous_at=previous("created_at"))
        .scan(original=last_non_null(when(is_session_start, struct(*order_cols))))
    )
    return sessions.rows.where(~is_session_start).select(
        "reservation_id",
        col("original.reservation_id").alias("original_id"),
        "party_size",
        seconds_between(col("original.created_at"), col("created_at")).alias(
            "seconds_after"
        ),
    )


def find_overbooked_reservations(
    reservations: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return bookings that exceed slot capacity, with the number of excess seats.

    Seats are allocated in creation order. An aggregation finds the few overbooked slots first, so
    only their bookings need sorting.
    """
    bookings = successful(reservations, "slot_id").where(col("party_size") > 0)
    capacities = slots.where(col("max_capacity").isNotNull()).select(
        "slot_id", greatest("max_capacity", lit(0)).alias("capacity")
    )
    overbooked_slots = (
        bookings.groupBy("slot_id")
        .agg(F.sum("party_size").alias("seats"))
        .join(capacities, "slot_id")
        .where(col("seats") > col("capacity"))
    )
    order_cols = ["is_undated", "created_at", "reservation_id"]
    candidate_bookings = materialize(
        skew_safe_join(bookings, overbooked_slots, ["slot_id"], "inner")
        .withColumn("is_undated", col("created_at").isNull())
        .select("slot_id", *order_cols, "party_size", "capacity")
    )
    bookings_by_slot = OrderedGroups.of(candidate_bookings, ["slot_id"], order_cols)
    running_totals = bookings_by_slot.scan(seats_so_far=running_sum("party_size"))
    excess_seats = col("seats_so_far") - col("capacity")
    return running_totals.rows.where(excess_seats > 0).select(
        "reservation_id",
        "slot_id",
        "seats_so_far",
        least("party_size", excess_seats).alias("seats_over"),
    )


def compute_corrected_monthly_visitors(reservations: DataFrame) -> DataFrame:
    """Return each month's published visitors, three data quality adjustments and corrected total.

    ``misspelt_status`` adds bookings that the report misses because the status differs in case,
    accents or padding. ``double_submits`` removes duplicates regardless of status spelling, and
    ``negative_sizes`` cancels out negative party sizes.
    """
    party_size = col("party_size").cast("bigint")
    is_exact_success = has_status(SUCCESS)
    is_normalized_success = (
        collate_case_insensitive(strip_white_space(col("status"))) == SUCCESS
    )
    bookings = reservations.where(is_exact_success | is_normalized_success)
    duplicates = double_submits(bookings.withColumn("status", lit(SUCCESS)))
    components = {
        "published": when(is_exact_success, party_size),
        "double_submits": when(known("original_id") & (party_size > 0), -party_size),
        "negative_sizes": when(is_exact_success & (party_size < 0), -party_size),
        "misspelt_status": when(~is_exact_success & (party_size > 0), party_size),
    }
    return (
        bookings.join(
            duplicates.select("reservation_id", "original_id"), "reservation_id", "left"
        )
        .groupBy(month_start("reservation_date").alias("month"))
        .agg(
            *(
                sum_or_zero(visitors).alias(name)
                for name, visitors in components.items()
            )
        )
        .withColumns(
            {"month": month_label("month"), "corrected": sum(map(col, components))}
        )
    )
