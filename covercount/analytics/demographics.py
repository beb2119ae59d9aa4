"""Booking activity by age group and gender; the daily report only describes registered users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from covercount.functions.basics import known, sums
from covercount.functions.calendar import hour_of, month_label, month_start
from covercount.functions.labels import age_label
from covercount.operators.asof import join_latest
from covercount.operators.joins import skew_safe_join, with_total
from covercount.report.customers import ATTRIBUTES, clean_users
from covercount.report.visitors import successful
from covercount.sources.profile_messages import parse_messages, deduplicate_profiles
from covercount.storage.scratch import materialize


def compute_visitor_demographics(
    users: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Compute each segment's percentage of registered users and of their bookings."""
    user_totals = (
        successful(reservations, "user_id")
        .groupBy("user_id")
        .agg(count("*").alias("bookings"), F.sum("party_size").alias("visitors"))
    )
    segments = materialize(
        clean_users(users)
        .join(user_totals, "user_id", "left")
        .groupBy(*ATTRIBUTES)
        .agg(
            count("*").alias("user_count"),
            count("bookings").alias("guests"),
            *sums("bookings", "visitors"),
        )
    )
    ratios = {
        ratio_col: try_divide(
            col(count_col) * 100, segments.agg(F.sum(count_col)).scalar()
        )
        for ratio_col, count_col in (
            ("user_ratio", "user_count"),
            ("booking_ratio", "bookings"),
        )
    }
    return segments.withColumns(ratios).fillna(0.0, list(ratios))


def compute_segment_hour_preference(
    reservations: DataFrame, users: DataFrame, slots: DataFrame
) -> DataFrame:
    """Compute each hour's ``share`` of segment bookings and its ``lift`` over the overall share."""
    slot_hours = slots.where(known("reservation_time")).select(
        "slot_id", hour_of(col("reservation_time")).alias("hour")
    )
    counts = materialize(
        successful(reservations)
        .join(slot_hours, "slot_id")
        .join(clean_users(users), "user_id")
        .groupBy(*ATTRIBUTES, "hour")
        .agg(count("*").alias("bookings"))
    )
    with_segment_total = with_total(counts, "bookings", "in_segment", ATTRIBUTES)
    hour_totals = counts.groupBy("hour").agg(F.sum("bookings").alias("in_hour"))
    share = col("bookings") / col("in_segment")
    baseline_share = col("in_hour") / col("overall")
    with_grand_total = with_total(hour_totals, "in_hour", "overall")
    return skew_safe_join(with_segment_total, with_grand_total, ["hour"]).select(
        *counts.columns, share.alias("share"), (share / baseline_share).alias("lift")
    )


def count_visitors_by_age_at_booking(
    reservations: DataFrame, profile_updates: DataFrame, users: DataFrame
) -> DataFrame:
    """Count monthly visitors by the age group in the user's profile as of booking time.

    Falls back to the current age group if no profile had been saved by then. ``from_history``
    counts the bookings that matched a historical profile.
    """
    profiles = deduplicate_profiles(parse_messages(profile_updates)).selectExpr(
        "user_id", "saved_at AS created_at", "0L AS reservation_id", "age_group"
    )
    bookings = successful(reservations).select(
        "user_id", "created_at", "reservation_id", "reservation_date", "party_size"
    )
    user_totals = (
        join_latest(
            bookings, materialize(profiles), "user_id", "created_at", "reservation_id"
        )
        .groupBy(
            "user_id",
            month_start("reservation_date").alias("month"),
            col("match").isNotNull().alias("is_saved"),
            col("match.age_group").alias("saved_age"),
        )
        .agg(
            count("*").alias("bookings"),
            F.sum("party_size").alias("visitors"),
            count("match").alias("from_history"),
        )
    )
    raw_age = when(col("is_saved"), col("saved_age")).otherwise(col("age_group"))
    return (
        user_totals.join(users.select("user_id", "age_group"), "user_id", "left")
        .groupBy("month", age_label(raw_age).alias("age_group"))
        .agg(*sums("bookings", "visitors", "from_history"))
        .withColumn("month", month_label("month"))
    )
