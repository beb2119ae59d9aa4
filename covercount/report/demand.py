"""Slot demand measures: occupancy, sold-out rate, sell-out speed and a combined preference score.

Aggregation has three stages. ``aggregate_slots_by_capacity`` reduces the table to integer counters,
``merge_partial_aggregates`` sums them over any grouping and ``with_measures`` derives the final
measures. Cubes, backfills and streams re-aggregate the same counters, so their results match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    lit,
    row_number,
    try_divide,
    when,
)

from covercount.functions import calendar, scores
from covercount.functions.basics import sum_or_zero, sums
from covercount.functions.rounding import round_fraction
from covercount.functions.status import SOLD_OUT, has_status

PARTIAL_COUNTERS = (
    "slots",
    "rated_slots",
    "sold_out_slots",
    "spare_minutes",
    "seats_taken",
)
SUMMED_COUNTERS = (
    "slots",
    "rated_slots",
    "sold_out_slots",
    "spare_minutes",
    "occupancy_sum",
)
ALL_MEASURES = ("avg_occupancy", "sold_out_rate", "speed_score", "preference_score")
PUBLISHED_MEASURES = ("avg_occupancy", "sold_out_rate", "preference_score")


def aggregate_slots_by_capacity(
    slots: DataFrame, group_cols: Sequence[Column | str], ignore_case: bool = False
) -> DataFrame:
    """Compute ``PARTIAL_COUNTERS`` per group and capacity.

    ``rated_slots`` counts slots with a non-null occupancy. Grouping by capacity requires only integer
    addition per slot; the high-precision division for occupancy runs once per capacity.
    """
    is_sold_out = has_status(SOLD_OUT, ignore_case)
    spare_minutes = when(
        is_sold_out, scores.minutes_under_horizon(scores.elapsed_minutes())
    )
    return slots.groupBy(*group_cols, "max_capacity").agg(
        count("*").alias("slots"),
        count(scores.seats_taken()).alias("rated_slots"),
        count_if(is_sold_out).alias("sold_out_slots"),
        sum_or_zero(spare_minutes).alias("spare_minutes"),
        sum_or_zero(scores.seats_taken()).alias("seats_taken"),
    )


def merge_partial_aggregates(
    grouped_partials: GroupedData, *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates into ``SUMMED_COUNTERS``. Decimals keep the sums order-independent."""
    scaled_seats = (col("seats_taken").cast("decimal(19,0)") * 100).cast(
        "decimal(38,16)"
    )
    return grouped_partials.agg(
        *sums("slots", "rated_slots", "sold_out_slots", "spare_minutes"),
        F.sum(try_divide(scaled_seats, "max_capacity")).alias("occupancy_sum"),
        *extra_aggs,
    )


def mean_occupancy() -> Column:
    """Return a merged aggregate's mean occupancy as a decimal, or null if ``rated_slots`` is 0.

    The last two digits are rounded off so that repeating decimals, such as thirds, that sum to a
    rounding tie produce that exact value.
    """
    return F.round(try_divide("occupancy_sum", "rated_slots"), 14)


def with_measures(aggregates: DataFrame) -> DataFrame:
    """Add the rounded measures to the output of ``merge_partial_aggregates``.

    Occupancy is averaged over slots where it is non-null; sold-out rate and speed use all slots.
    """
    slot_count = col("slots")
    measures = {
        "avg_occupancy": coalesce(
            F.round(mean_occupancy(), 1).cast("double"), lit(0.0)
        ),
        "sold_out_rate": round_fraction(col("sold_out_slots") * 100, slot_count),
        "speed_score": round_fraction(
            col("spare_minutes") * 100, slot_count * scores.SPEED_HORIZON_MINUTES
        ),
    }
    score = scores.preference_score(*map(col, measures))
    return aggregates.withColumns(measures).withColumn("preference_score", score)


def compute_demand(slots: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the slot count and all four measures, grouped by ``group_cols``."""
    aggregates = merge_partial_aggregates(
        aggregate_slots_by_capacity(slots, group_cols).groupBy(*group_cols)
    )
    return with_measures(aggregates).select(*group_cols, "slots", *ALL_MEASURES)


def with_weekday(slots: DataFrame) -> DataFrame:
    """Add the ISO ``weekday`` (Monday = 1, Sunday = 7) of ``reservation_date``."""
    return slots.withColumn("weekday", calendar.iso_weekday("reservation_date"))


def time_slot_preference(slots: DataFrame) -> DataFrame:
    """Compute demand per slot time, numbered chronologically.

    18:00 and 18:30 are separate rows, both labelled ``18시``.
    """
    hour = calendar.hour_label(col("reservation_time"))
    return compute_demand(slots, "reservation_time").select(
        _row_number_by("reservation_time"), hour.alias("hour"), *PUBLISHED_MEASURES
    )


def compute_weekday_preference(slots: DataFrame) -> DataFrame:
    """Compute demand per weekday, numbered Monday to Sunday with the null-date group first."""
    label = calendar.weekday_label(col("weekday"))
    return compute_demand(with_weekday(slots), "weekday").select(
        _row_number_by("weekday"), label.alias("weekday"), *PUBLISHED_MEASURES
    )


def slot_scores(slots: DataFrame) -> DataFrame:
    """Compute demand measures per slot. Only the preference score is rounded."""
    enriched_slots = slots.withColumns(
        {
            "sold_out": has_status(SOLD_OUT).cast("int"),
            "elapsed_minutes": scores.elapsed_minutes(),
        }
    )
    minutes_to_sell_out = when(col("sold_out") == 1, col("elapsed_minutes"))
    rounded_measures = {
        "rounded_occupancy": round_fraction(
            scores.seats_taken() * 100, col("max_capacity")
        ),
        "sold_out_rate": col("sold_out") * 100.0,
        "rounded_speed": round_fraction(
            scores.minutes_under_horizon(minutes_to_sell_out) * 100,
            scores.SPEED_HORIZON_MINUTES,
        ),
    }
    return enriched_slots.withColumns(rounded_measures).select(
        "slot_id",
        scores.occupancy().alias("occupancy"),
        "sold_out",
        "elapsed_minutes",
        scores.speed_score(minutes_to_sell_out).alias("speed_score"),
        scores.preference_score(*map(col, rounded_measures)).alias("preference_score"),
    )


def slot_calendar_keys(slots: DataFrame) -> DataFrame:
    """Return each slot's calendar labels and start time, which may fall on the following day."""
    weekday = calendar.iso_weekday("reservation_date")
    return slots.select(
        "slot_id",
        calendar.hour_label(col("reservation_time")).alias("hour"),
        calendar.month_label("reservation_date").alias("month"),
        calendar.weekday_name(weekday).alias("weekday_name"),
        dayofweek("reservation_date").alias("weekday_number"),
        calendar.weekday_label(weekday).alias("weekday"),
        calendar.slot_start().alias("starts_at"),
    )


def _row_number_by(order_col: str) -> Column:
    """Number aggregated rows by ``order_col``.

    The unpartitioned window is safe because times of day and weekdays have bounded cardinality.
    """
    return row_number().over(Window.orderBy(order_col)).alias("position")
