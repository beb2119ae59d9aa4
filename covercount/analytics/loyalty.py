"""Cohort retention and customer loyalty metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from covercount.functions.basics import median_of_sorted, sum_or_zero
from covercount.functions.calendar import month_label, month_number, month_from_number
from covercount.functions.rounding import divide_toward_zero
from covercount.operators.ranking import histogram
from covercount.report.visitors import successful
from covercount.storage.scratch import materialize

NUM_GRADES = 5


def compute_cohort_retention(reservations: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each guest's first visit."""
    guests = (
        successful(reservations, "user_id", "reservation_date")
        .groupBy("user_id")
        .agg(collect_set(month_number("reservation_date")).alias("months"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        guests.select(
            array_min("months").alias("cohort"), explode("months").alias("month")
        )
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
        .withColumn("cohort", month_label(month_from_number(col("cohort"))))
    )


def compute_customer_loyalty(reservations: DataFrame, as_of: date) -> DataFrame:
    """Compute each guest's recency, frequency and volume (graded 1 to 5) and median visit gap.

    Only visits before ``as_of`` count. Each guest's distinct visit days are collected into one
    array, whose size is bounded by the number of days in the date range.
    """
    guests = (
        successful(reservations, "user_id")
        .where(col("reservation_date") < as_of)
        .groupBy("user_id")
        .agg(
            sort_array(collect_set(datediff(lit(as_of), "reservation_date"))).alias(
                "ago"
            ),
            sum_or_zero("party_size").alias("visitors"),
        )
    )
    prior_days_ago = F.slice("ago", 2, size("ago"))
    gaps = transform(
        prior_days_ago, lambda days_ago, index: days_ago - get("ago", index)
    )
    guest_metrics = guests.withColumn("gaps", sort_array(gaps)).select(
        "user_id",
        get("ago", 0).alias("recency_days"),
        size("ago").cast("bigint").alias("visit_days"),
        "visitors",
        median_of_sorted(col("gaps")).alias("median_gap_days"),
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("visit_days"),
        "volume_score": col("visitors"),
    }
    return _with_quantile_grades(materialize(guest_metrics), metrics)


def _with_quantile_grades(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Add a quantile grade per metric, based on the fraction of rows with a strictly lower value.

    Only each grade's lower bound is collected, which avoids sorting or joining the input rows.
    """
    unpivoted = df.withColumns(metrics).unpivot([], list(metrics), "merit", "value")
    rows_below = col("rows_up_to") - col("rows_at")
    grade_expr = divide_toward_zero(rows_below * NUM_GRADES, col("rows_in_group")) + 1
    thresholds = (
        histogram(unpivoted, ["merit"], "value")
        .groupBy("merit", grade_expr)
        .agg(F.min("value"))
    )
    grades = dict.fromkeys(metrics, lit(1))
    for metric, grade, lower_bound in sorted(thresholds.collect()):
        grades[metric] = when(metrics[metric] >= lower_bound, grade).otherwise(
            grades[metric]
        )
    return df.withColumns(grades)
