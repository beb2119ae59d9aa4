"""The report's demand measures, aggregated by calendar, venue and region dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from covercount.functions.basics import known, sums
from covercount.functions.calendar import hour_of, month_label, month_start
from covercount.functions.status import FAILED, SUCCESS, has_status
from covercount.operators.joins import union_by_name
from covercount.operators.ranking import top_n_per_group
from covercount.report import demand


def demand_cube(slots: DataFrame) -> DataFrame:
    """Compute demand measures by month, weekday and hour, with all subtotals.

    ``level`` is the grouping id, a bitmask of rolled-up dimensions (month 4, weekday 2, hour 1).
    Slots are pre-aggregated so that the cube does not expand the raw rows eightfold.
    """
    dimensions = ["month", "weekday", "hour"]
    with_dimensions = demand.with_weekday(slots).withColumns(
        {
            "month": month_start("reservation_date"),
            "hour": hour_of(col("reservation_time")),
        }
    )
    cube = demand.aggregate_slots_by_capacity(with_dimensions, dimensions).cube(
        *dimensions
    )
    aggregated = demand.merge_partial_aggregates(
        cube, grouping_id().cast("int").alias("level")
    )
    return (
        demand.with_measures(aggregated)
        .withColumn("month", month_label("month"))
        .select("level", *dimensions, "slots", *demand.ALL_MEASURES)
    )


def venue_best_times(slots: DataFrame, top_n: int = 3, min_slots: int = 5) -> DataFrame:
    """Return each venue's top-scoring (weekday, time) pairs with at least ``min_slots`` slots."""
    scheduled = slots.where(known("venue_id", "reservation_date", "reservation_time"))
    time_keys = ["weekday", "reservation_time"]
    demand_by_time = demand.compute_demand(
        demand.with_weekday(scheduled), "venue_id", *time_keys
    )
    order_by = [desc("preference_score"), desc("slots"), *time_keys]
    eligible = demand_by_time.where(col("slots") >= min_slots)
    top_times = top_n_per_group(eligible, ["venue_id"], order_by, top_n)
    return top_times.select(
        "venue_id", "rank", *time_keys, "slots", *demand.PUBLISHED_MEASURES
    )


def with_day_kind(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``day_kind`` for the ``reservation_date``: ``holiday``, its ``eve``, or ``ordinary``.

    The broadcast lookup has one row per date, so at most 366 per year regardless of input size.
    """
    holiday_and_eve = explode(array("holiday_date", date_sub("holiday_date", 1)))
    holiday_lookup = (
        holidays.withColumn("reservation_date", holiday_and_eve)
        .groupBy("reservation_date")
        .agg(
            bool_or(col("reservation_date") == col("holiday_date")).alias("is_holiday")
        )
    )
    is_holiday = col("is_holiday")
    day_kind = (
        when(is_holiday, "holiday").when(~is_holiday, "eve").otherwise("ordinary")
    )
    joined = df.join(broadcast(holiday_lookup), "reservation_date", "left")
    return joined.withColumn("day_kind", day_kind).drop("is_holiday")


def compute_holiday_demand(slots: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute unrounded demand by weekday and ``day_kind``, with its lift over ordinary days."""
    daily = demand.aggregate_slots_by_capacity(
        slots.where(known("reservation_date")), ["reservation_date"]
    )
    grouped = demand.with_weekday(with_day_kind(daily, holidays)).groupBy(
        "weekday", "day_kind"
    )
    measures = demand.merge_partial_aggregates(grouped).select(
        "weekday",
        "day_kind",
        "slots",
        coalesce(demand.mean_occupancy().cast("double"), lit(0.0)).alias(
            "avg_occupancy"
        ),
        (col("sold_out_slots") * 100 / col("slots")).alias("sold_out_rate"),
    )
    ordinary_occupancy = when(col("day_kind") == "ordinary", col("avg_occupancy"))
    baseline = F.max(ordinary_occupancy).over(Window.partitionBy("weekday"))
    return measures.withColumn("occupancy_lift", try_divide("avg_occupancy", baseline))


def roll_up_region_demand(
    venues: DataFrame, slots: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Roll up seat capacity, booked visitors and refused visitors by region and category."""
    capacity = col("max_capacity")
    party_size = col("party_size")
    supply = slots.select(
        "venue_id", lit(1).alias("slots"), when(capacity > 0, capacity).alias("seats")
    )
    requests = reservations.where(
        col("status").isin(SUCCESS, FAILED) & (party_size > 0)
    ).select(
        "venue_id",
        when(has_status(SUCCESS), party_size).alias("visitors"),
        when(has_status(FAILED), party_size).alias("turned_away"),
    )
    totals = sums("slots", "seats", "visitors", "turned_away")
    level = get(lit(["category", "region", "total"]), bit_count(grouping_id()))
    rolled_up = (
        venues.join(
            union_by_name(supply, requests).groupBy("venue_id").agg(*totals),
            "venue_id",
            "left",
        )
        .rollup("region", "category")
        .agg(level.alias("level"), count("*").alias("venue_count"), *totals)
    )
    return rolled_up.select(
        "level",
        *(name for name in rolled_up.columns if name != "level"),
        try_divide(col("visitors") * 100, "seats").alias("fill_rate"),
    )
