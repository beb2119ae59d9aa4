"""Referential integrity and reconciliation checks across the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, struct

from covercount.functions.basics import true_condition_names, sum_or_zero
from covercount.operators.joins import union_by_name
from covercount.report.visitors import successful


def find_referential_violations(
    reservations: DataFrame, slots: DataFrame, users: DataFrame, venues: DataFrame
) -> DataFrame:
    """Return one row per reservation and ``problem``.

    Flags a missing user, slot or venue, and a date or venue that differs from the slot's.
    """
    slot_lookup = slots.select(
        "slot_id", struct("venue_id", "reservation_date").alias("slot")
    )
    joined = (
        reservations.join(slot_lookup, "slot_id", "left")
        .join(users.select("user_id", lit(True).alias("user")), "user_id", "left")
        .join(venues.select("venue_id", lit(True).alias("venue")), "venue_id", "left")
    )
    violation_conditions = {
        "missing_user": col("user").isNull(),
        "missing_slot": col("slot").isNull(),
        "missing_venue": col("venue").isNull(),
        "date_mismatch": col("reservation_date") != col("slot.reservation_date"),
        "venue_mismatch": col("venue_id") != col("slot.venue_id"),
    }
    return joined.select(
        "reservation_id",
        explode(true_condition_names(violation_conditions)).alias("problem"),
    )


def find_counter_mismatches(slots: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return slots whose seat counter is null or differs from their successfully booked seats.

    Both tables are unioned into one aggregation, so hot keys are pre-aggregated before the shuffle.
    """
    counter_seats = col("max_capacity").cast("bigint") - col("remaining_capacity")
    counters = slots.select(
        "slot_id", counter_seats.alias("seats"), lit(True).alias("is_slot")
    )
    bookings = successful(reservations, "slot_id").select("slot_id", "party_size")
    return (
        union_by_name(counters, bookings)
        .groupBy("slot_id")
        .agg(
            F.max("seats").alias("counter_seats"),
            sum_or_zero("party_size").alias("booked_seats"),
            count_if(col("is_slot").isNull()).alias("bookings"),
            bool_or("is_slot").alias("is_slot"),
        )
        .withColumn("difference", col("counter_seats") - col("booked_seats"))
        .where(col("is_slot") & ~col("difference").eqNullSafe(0))
        .drop("is_slot")
    )
