"""Monthly visitor totals and party size metrics for successful reservations.

``compute_monthly_totals`` and ``compute_party_size_shares`` take rows of ``month`` and ``party_size``
weighted by a ``bookings`` count, so they work on both individual reservations and the report's
shared pre-aggregated counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from covercount.functions.basics import known, sum_or_zero, sums
from covercount.functions.calendar import month_label, month_start
from covercount.functions.rounding import round_fraction
from covercount.functions.status import SUCCESS, has_status


def successful(reservations: DataFrame, *required_cols: str) -> DataFrame:
    """Return successful reservations with non-null values in all ``required_cols``."""
    return reservations.where(has_status(SUCCESS) & known("status", *required_cols))


def count_bookings(
    reservations: DataFrame, group_cols: Sequence[str] = (), ignore_case: bool = False
) -> DataFrame:
    """Count successful ``bookings`` per month and party size.

    This is the only aggregate the report needs from the reservations table.
    """
    bookings = _prepare_successful_bookings(reservations, ignore_case)
    return bookings.groupBy(*group_cols, "month", "party_size").agg(*sums("bookings"))


def compute_monthly_totals(
    booking_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_visitors`` per ``month`` label."""
    total_visitors = sum_or_zero(col("party_size") * col("bookings"))
    totals = booking_counts.groupBy(*group_cols, "month").agg(
        total_visitors.alias("total_visitors")
    )
    return totals.withColumn("month", month_label("month"))


def compute_party_size_shares(
    booking_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count`` and ``ratio`` per ``known_size``.

    Null sizes form their own group, reported with ``party_size`` 0.
    """
    grouped_by_size = booking_counts.groupBy(
        *group_cols, col("party_size").alias("known_size")
    )
    total_bookings = F.sum("count").over(Window.partitionBy(*group_cols))
    return grouped_by_size.agg(F.sum("bookings").alias("count")).withColumns(
        {
            "party_size": coalesce("known_size", lit(0)).cast("bigint"),
            "ratio": round_fraction(col("count") * 100, total_bookings),
        }
    )


def mean_party_size(size_col: str, count_col: str) -> Column:
    """Return ``avg_party_size``: the weighted mean of non-null sizes to one decimal, or 0 if none."""
    total_visitors = F.sum(col(size_col) * col(count_col))
    total_bookings = F.sum(when(known(size_col), col(count_col)))
    return coalesce(round_fraction(total_visitors, total_bookings), lit(0.0)).alias(
        "avg_party_size"
    )


def monthly_visitors(reservations: DataFrame) -> DataFrame:
    """Compute total visitors for each month with bookings. Null dates are grouped under a null month."""
    return compute_monthly_totals(_prepare_successful_bookings(reservations))


def compute_party_size_distribution(reservations: DataFrame) -> DataFrame:
    """Count bookings per party size and rank by descending count, breaking ties by smaller size."""
    position = row_number().over(Window.orderBy(desc("count"), "party_size"))
    shares = compute_party_size_shares(_prepare_successful_bookings(reservations))
    return shares.select(position.alias("position"), "party_size", "count", "ratio")


def avg_party_size(reservations: DataFrame) -> DataFrame:
    """Return the mean party size as a single-row DataFrame."""
    return _prepare_successful_bookings(reservations).agg(
        mean_party_size("party_size", "bookings")
    )


def _prepare_successful_bookings(
    reservations: DataFrame, ignore_case: bool = False
) -> DataFrame:
    return reservations.where(has_status(SUCCESS, ignore_case)).withColumns(
        {"month": month_start("reservation_date"), "bookings": lit(1).cast("bigint")}
    )
