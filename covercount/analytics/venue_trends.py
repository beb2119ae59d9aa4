"""Visitor time series per venue.

Bookings are always pre-aggregated by day or month, so each window partition holds one row per
period regardless of the venue's size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from covercount.functions.basics import known, median_of_sorted, sum_or_zero, sums
from covercount.functions.calendar import (
    lead_days,
    month_label,
    month_number,
    month_from_number,
)
from covercount.operators.ranking import with_rank
from covercount.operators.series import fill_gaps
from covercount.report.visitors import successful


def compute_booking_pace(
    reservations: DataFrame, before: date, horizon_days: int = 30
) -> DataFrame:
    """Compute each venue's count and share of visitors booked at least ``days_ahead`` days early.

    Only visits dated earlier than ``before`` are included, since later dates are still incomplete.
    """
    completed = successful(reservations, "venue_id", "created_at").where(
        (col("party_size") > 0) & (col("reservation_date") < before)
    )
    clamped_lead_days = greatest(least(lead_days(), lit(horizon_days)), lit(-1))
    lead_totals = (
        completed.groupBy("venue_id", clamped_lead_days.alias("lead"))
        .agg(F.sum("party_size").alias("visitors"))
        .groupBy("venue_id")
        .agg(
            map_from_entries(collect_list(struct("lead", "visitors"))).alias(
                "visitors_at"
            ),
            F.sum("visitors").alias("total"),
        )
    )
    visitors = try_element_at("visitors_at", col("days_ahead"))
    cumulative_window = Window.partitionBy("venue_id").orderBy(desc("days_ahead"))
    cumulative_visitors = coalesce(F.sum(visitors).over(cumulative_window), lit(0))
    return (
        lead_totals.withColumn(
            "days_ahead", explode(sequence(lit(0), lit(horizon_days)))
        )
        .withColumn("visitors_booked", cumulative_visitors)
        .selectExpr(
            "venue_id",
            "days_ahead",
            "visitors_booked",
            "visitors_booked / total AS share",
        )
    )


def compute_monthly_growth(reservations: DataFrame) -> DataFrame:
    """Compute each venue's gap-filled monthly visitors, MoM/YoY percent growth and monthly rank."""
    monthly_totals = (
        successful(reservations, "venue_id", "reservation_date")
        .groupBy("venue_id", month_number("reservation_date").alias("month"))
        .agg(sum_or_zero("party_size").alias("visitors"))
    )

    def growth_pct(months: int) -> Column:
        previous = lag("visitors", months).over(
            Window.partitionBy("venue_id").orderBy("month")
        )
        return when(previous > 0, (col("visitors") - previous) * 100 / previous)

    series = fill_gaps(monthly_totals, ["venue_id"], "month").withColumns(
        {"month_growth": growth_pct(1), "year_growth": growth_pct(12)}
    )
    ranked = with_rank(series, ["month"], "visitors")
    return ranked.withColumn("month", month_label(month_from_number(col("month"))))


def rolling_visitors(reservations: DataFrame) -> DataFrame:
    """Compute each venue's gap-filled daily visitors, rolling sums and 28-day distinct guests.

    The distinct count is exact and avoids collecting sets of guests. A guest enters the count on a
    visit with no other in the preceding 27 days, and leaves it 28 days after a visit with no other
    in the following 27 days.
    """
    guest_days = (
        successful(reservations, "venue_id", "reservation_date")
        .groupBy("venue_id", "user_id", unix_date("reservation_date").alias("day"))
        .agg(F.sum("party_size").alias("visitors"))
    )
    guest_window = Window.partitionBy("venue_id", "user_id").orderBy("day")

    def has_visit_gap(other_day: Column) -> Column:
        return known("user_id") & (
            other_day.isNull() | (F.abs(other_day - col("day")) >= 28)
        )

    daily_totals = (
        guest_days.withColumn("enters", has_visit_gap(lag("day").over(guest_window)))
        .withColumn("leaves", has_visit_gap(lead("day").over(guest_window)))
        .groupBy("venue_id", "day")
        .agg(
            *sums("visitors"),
            *(count_if(name).alias(name) for name in ("enters", "leaves")),
        )
    )
    venue_window = Window.partitionBy("venue_id").orderBy("day")

    def rolling_sum(col_name: str, window_days: int) -> Column:
        return F.sum(col_name).over(venue_window.rowsBetween(1 - window_days, 0))

    retained_guests = F.sum(col("enters") - col("leaves")).over(venue_window)
    return fill_gaps(daily_totals, ["venue_id"], "day").select(
        "venue_id",
        date_from_unix_date("day").alias("visit_date"),
        "visitors",
        rolling_sum("visitors", 7).alias("visitors_7d"),
        rolling_sum("visitors", 28).alias("visitors_28d"),
        (retained_guests + rolling_sum("leaves", 28)).alias("guests_28d"),
    )


def detect_visitor_anomalies(
    reservations: DataFrame,
    before: date,
    weeks: int = 8,
    min_days: int = 4,
    threshold: float = 6.0,
) -> DataFrame:
    """Return venue days whose visitor count is more than ``threshold`` MADs from the baseline.

    ``baseline`` is the median for the same weekday over the preceding ``weeks`` weeks. ``spread``
    is the median absolute deviation (MAD), floored at 1 for the comparison. Days without bookings
    are skipped, and at least ``min_days`` days of history are required.
    """
    daily_totals = (
        successful(reservations, "venue_id")
        .where(col("reservation_date") < before)
        .groupBy("venue_id", "reservation_date")
        .agg(sum_or_zero("party_size").alias("visitors"))
    )
    window = (
        Window.partitionBy("venue_id", weekday("reservation_date"))
        .orderBy(unix_date("reservation_date"))
        .rangeBetween(-7 * weeks, -7)
    )
    abs_deviations = transform(
        "history", lambda visitors: F.abs(visitors - col("baseline"))
    )
    max_deviation = greatest("spread", lit(1)) * threshold
    return (
        daily_totals.withColumn(
            "history", sort_array(collect_list("visitors").over(window))
        )
        .where(size("history") >= min_days)
        .withColumn("baseline", median_of_sorted(col("history")))
        .withColumn("distances", sort_array(abs_deviations))
        .withColumn("spread", median_of_sorted(col("distances")))
        .where(F.abs(col("visitors") - col("baseline")) > max_deviation)
        .drop("history", "distances")
    )
