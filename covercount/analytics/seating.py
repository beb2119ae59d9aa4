"""Visit overlap analysis, using a sweep line over arrivals and departures to avoid a self-join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, struct, when

from covercount.functions.basics import known
from covercount.functions.calendar import slot_start
from covercount.operators.ordered import OrderedGroups, running_sum
from covercount.report.visitors import successful
from covercount.storage.scratch import materialize

DEFAULT_DINING_MINUTES = 90


def visits(reservations: DataFrame, slots: DataFrame, venues: DataFrame) -> DataFrame:
    """Join successful reservations to their slot's ``venue_id``, ``starts_at`` and ``ends_at``."""
    venue_durations = venues.where(col("dining_minutes") > 0).select(
        "venue_id", "dining_minutes"
    )
    duration = lit(timedelta(minutes=1)) * coalesce(
        "dining_minutes", lit(DEFAULT_DINING_MINUTES)
    )
    slot_intervals = (
        slots.where(known("venue_id", "reservation_date", "reservation_time"))
        .join(venue_durations, "venue_id", "left")
        .withColumns({"starts_at": slot_start(), "ends_at": slot_start() + duration})
        .select("slot_id", "venue_id", "starts_at", "ends_at")
    )
    bookings = successful(reservations).select(
        "reservation_id", "user_id", "slot_id", "party_size"
    )
    return bookings.join(slot_intervals, "slot_id")


def find_overlapping_visits(all_visits: DataFrame) -> DataFrame:
    """Return visits that overlap other visits by the same user, with their ``overlap_count``.

    Intervals are half-open, so back-to-back visits do not overlap. The count is the number of
    arrivals before the visit ends, minus the visit itself and the departures up to its start.
    """
    user_visits = all_visits.where(known("user_id"))
    intervals = materialize(
        user_visits.select("reservation_id", "user_id", "starts_at", "ends_at")
    )
    is_arrival = col("is_arrival")
    order_by = ["moment", "is_arrival", "reservation_id"]
    running_counts = OrderedGroups.of(
        _explode_visit_events(intervals), ["user_id"], order_by
    ).scan(
        arrived=running_sum(is_arrival.cast("int")),
        gone=running_sum((~is_arrival).cast("int")),
    )
    contribution = when(is_arrival, -col("gone")).otherwise(col("arrived") - 1)
    return (
        running_counts.rows.groupBy("reservation_id", "user_id")
        .agg(
            F.min("moment").alias("starts_at"),
            F.max("moment").alias("ends_at"),
            F.sum(contribution).alias("overlap_count"),
        )
        .where(col("overlap_count") > 0)
    )


def peak_seats(all_visits: DataFrame) -> DataFrame:
    """Compute peak seat usage and when it was first reached, per venue and arrival date."""
    is_arrival = col("is_arrival")
    party_size = col("party_size")
    seat_deltas = (
        _explode_visit_events(all_visits.where(party_size > 0))
        .groupBy("venue_id", "moment")
        .agg(
            count_if(is_arrival).alias("arrivals"),
            F.sum(when(is_arrival, party_size).otherwise(-party_size)).alias(
                "net_seats"
            ),
        )
    )
    timelines = OrderedGroups.of(materialize(seat_deltas), ["venue_id"], ["moment"])
    return (
        timelines.scan(seats=running_sum("net_seats"))
        .rows.where(col("arrivals") > 0)
        .groupBy("venue_id", col("moment").cast("date").alias("visit_date"))
        .agg(
            F.sum("arrivals").alias("visits"),
            F.max("seats").alias("peak_seats"),
            min_by("moment", struct(-col("seats"), "moment")).alias("peak_at"),
        )
    )


def _explode_visit_events(intervals: DataFrame) -> DataFrame:
    """Explode each visit into an arrival and a departure event, timestamped by ``moment``."""
    stack_expr = "stack(2, starts_at, true, ends_at, false) AS (moment, is_arrival)"
    return intervals.selectExpr("*", stack_expr)
