"""Approximate aggregations that use fixed-size sketches to avoid shuffling every booking."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from covercount.functions import calendar
from covercount.functions.basics import known, sketch_merge_key, sums
from covercount.report.visitors import successful


def estimate_distinct_guests(reservations: DataFrame) -> DataFrame:
    """Estimate distinct guests per venue and month, per venue, per month and overall.

    HyperLogLog sketches (standard error under 1%) are built once and merged for coarser levels.
    """
    sketches = (
        successful(reservations, "user_id", "venue_id", "reservation_date")
        .groupBy("venue_id", calendar.month_start("reservation_date").alias("month"))
        .agg(
            count("*").alias("bookings"), hll_sketch_agg("user_id", 14).alias("sketch")
        )
    )
    level = get(
        lit(["venue_month", "venue", "month", "total"]), grouping_id().cast("int")
    )
    guest_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.cube("venue_id", "month")
        .agg(level.alias("level"), *sums("bookings"), guest_count.alias("guests"))
        .withColumn("month", calendar.month_label("month"))
        .select("level", "venue_id", "month", "bookings", "guests")
    )


def estimate_lead_time_quantiles(
    reservations: DataFrame, slots: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of the minutes from booking to slot start, per month and channel."""
    slot_starts = slots.where(known("reservation_date", "reservation_time")).select(
        "slot_id",
        calendar.month_start("reservation_date").alias("month"),
        calendar.slot_start().alias("starts_at"),
    )
    lead_minutes = calendar.minutes_between(col("created_at"), col("starts_at"))
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        lead_minutes, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        successful(reservations, "created_at")
        .join(slot_starts, "slot_id")
        .groupBy("month", "channel")
        .agg(
            count("*").alias("bookings"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
        .withColumn("month", calendar.month_label("month"))
    )


def find_heavy_hitter_accounts(reservations: DataFrame, k: int = 2000) -> DataFrame:
    """Find accounts that make at least ``1 / k`` of all booking attempts, in a single pass.

    The sketch never undercounts, and overcounts by less than a fifth of that threshold.
    """
    max_items_tracked = lit(k * 25)
    max_results = lit(k * 2)
    sketches = (
        reservations.where(known("user_id"))
        .groupBy(sketch_merge_key())
        .agg(
            call_function(
                "approx_top_k_accumulate", "user_id", max_items_tracked
            ).alias("sketch"),
            count("*").alias("total_tries"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        *sums("total_tries"),
    )
    top_accounts = inline(call_function("approx_top_k_estimate", "sketch", max_results))
    return merged.select(top_accounts.alias("user_id", "tries"), "total_tries").where(
        col("tries") * k >= col("total_tries")
    )
