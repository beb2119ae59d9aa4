"""Unconstrained demand: the seats a slot could have filled without its capacity limit.

The service records every failed booking attempt, so lost demand is counted rather than inferred.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from covercount.functions.basics import known, sum_or_zero, sums
from covercount.functions.scores import seats_taken
from covercount.functions.status import CLOSED, FAILED, SOLD_OUT, SUCCESS, has_status
from covercount.operators.ranking import histogram, percentile
from covercount.report.demand import with_weekday


def aggregate_requested_seats(reservations: DataFrame) -> DataFrame:
    """Sum the ``booked`` and ``turned_away`` seats per slot.

    A user's failed attempts are deduplicated to the largest party, and ignored if the user also
    booked the same slot successfully. Anonymous attempts are counted individually.
    """
    attempts = reservations.where(
        col("status").isin(SUCCESS, FAILED) & known("slot_id") & (col("party_size") > 0)
    )
    anonymous_attempt_id = when(col("user_id").isNull(), col("reservation_id"))
    parties = attempts.groupBy("slot_id", "user_id", anonymous_attempt_id).agg(
        F.sum(when(has_status(SUCCESS), col("party_size"))).alias("booked"),
        F.max("party_size").alias("largest"),
    )
    rejected_seats = sum_or_zero(when(col("booked").isNull(), col("largest")))
    return parties.groupBy("slot_id").agg(
        *sums("booked"), rejected_seats.alias("turned_away")
    )


def suggest_capacities(
    slots: DataFrame, reservations: DataFrame, cutoff: date, service_percent: int = 90
) -> DataFrame:
    """Return demand per weekly seating and the capacity meeting it on ``service_percent`` of days.

    A slot's demand is its filled seats plus those turned away. For a sold-out slot, filled seats
    are at least its capacity and its own seats-taken counter, even if reservation records are
    missing. ``sold_out_demand`` is the mean over sold-out slots. A suggested capacity of 0 means
    the seating had no demand on that percentage of days and may not be worth offering. Closed
    slots are excluded, as are slots on or after ``cutoff``, which are still taking bookings.
    """
    sold_out_seats = when(has_status(SOLD_OUT), greatest("max_capacity", seats_taken()))
    filled_seats = greatest("booked", sold_out_seats, lit(0))
    seating_keys = ["venue_id", "weekday", "reservation_time"]
    is_past = col("reservation_date") < cutoff
    offered_slots = slots.where(
        is_past & (col("max_capacity") > 0) & ~has_status(CLOSED)
    )
    slot_demand = (
        with_weekday(offered_slots)
        .where(known(*seating_keys))
        .join(aggregate_requested_seats(reservations), "slot_id", "left")
        .withColumn("demand", filled_seats + coalesce("turned_away", lit(0)))
    )
    extra_aggs = [
        count_if(has_status(SOLD_OUT)).alias("sold_out"),
        *sums("max_capacity", "booked"),
    ]
    slot_count = F.sum("rows_at")
    sold_out_count = F.sum("sold_out")
    demand = col("demand")
    return (
        histogram(slot_demand, seating_keys, "demand", *extra_aggs)
        .groupBy(*seating_keys)
        .agg(
            slot_count.alias("slots"),
            sold_out_count.alias("sold_out_slots"),
            (F.sum("max_capacity") / slot_count).alias("avg_capacity"),
            (F.sum("booked") / slot_count).alias("avg_booked"),
            (F.sum(demand * col("rows_at")) / slot_count).alias("avg_demand"),
            try_divide(F.sum(demand * col("sold_out")), sold_out_count).alias(
                "sold_out_demand"
            ),
            percentile("demand", service_percent).alias("suggested_capacity"),
        )
    )
