"""Slot sell-out analytics: time to sell out, survival curves and weekly streaks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    least,
    lit,
    product,
    row_number,
    when,
)

from covercount.functions import calendar, scores
from covercount.functions.basics import known, sum_or_zero
from covercount.functions.rounding import divide_toward_zero
from covercount.functions.status import SOLD_OUT, has_status
from covercount.operators.changes import (
    CHANGE_ORDER,
    INSERT,
    has_op,
    has_status_after_change,
)
from covercount.operators.ordered import OrderedGroups, following, previous
from covercount.operators.ranking import histogram, percentile
from covercount.report.demand import with_weekday
from covercount.storage.scratch import materialize


def compute_sellout_percentiles(slots: DataFrame) -> DataFrame:
    """Compute exact percentiles of minutes to sell out for each slot time.

    ``fast_slots`` counts the slots that sold out in under ``SPEED_HORIZON_MINUTES``.
    """
    sold_out = slots.where(has_status(SOLD_OUT) & known("created_at", "updated_at"))
    durations = sold_out.withColumn("minutes", scores.elapsed_minutes())
    fast_slot_count = when(
        col("minutes") < scores.SPEED_HORIZON_MINUTES, col("rows_at")
    )
    return (
        histogram(durations, ["reservation_time"], "minutes")
        .groupBy("reservation_time")
        .agg(
            F.sum("rows_at").alias("slots"),
            *(
                percentile("minutes", percent).alias(f"p{percent}")
                for percent in (10, 50, 90)
            ),
            sum_or_zero(fast_slot_count).alias("fast_slots"),
        )
    )


def extract_sellout_times(slot_changes: DataFrame) -> DataFrame:
    """Derive each slot's opening time, first sell-out and sold-out intervals from the change log.

    The report, by contrast, can only approximate the sell-out time from the last update.
    Slots with no insert event or no sell-out in the log are excluded.
    """
    events = slot_changes.select(
        "slot_id",
        *CHANGE_ORDER,
        has_op(INSERT).alias("is_opening"),
        has_status_after_change(SOLD_OUT).alias("is_full"),
    )
    changed_at = col("changed_at")
    is_full = col("is_full")
    histories = OrderedGroups.of(
        materialize(events.distinct()), ["slot_id"], CHANGE_ORDER
    ).scan(was_full=previous(is_full), full_until=following(when(~is_full, changed_at)))
    interval_start = when(is_full & ~col("was_full").eqNullSafe(True), changed_at)
    completed_interval_seconds = F.sum(col("full_until") - interval_start).cast(
        "bigint"
    )
    minutes_to_sellout = calendar.minutes_between(
        col("opened_at"), col("first_sold_out_at")
    )
    return (
        histories.rows.groupBy("slot_id")
        .agg(
            F.min(when(col("is_opening"), changed_at)).alias("opened_at"),
            F.min(interval_start).alias("first_sold_out_at"),
            count(interval_start).alias("spells"),
            coalesce(completed_interval_seconds, lit(0)).alias("ended_spell_seconds"),
        )
        .where(known("opened_at", "first_sold_out_at"))
        .withColumn("speed_score", scores.speed_score(minutes_to_sellout))
    )


def estimate_survival_curve(slots: DataFrame, observed_until: datetime) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve of time to sell out for each weekday.

    ``still_open`` is the probability that a slot has not sold out ``hours`` after opening. Slots
    that did not sell out are right-censored at the earlier of their start and ``observed_until``.
    """
    is_scheduled = known("reservation_date", "reservation_time") & (
        col("max_capacity") > 0
    )
    censored_at = least(calendar.slot_start(), calendar.wall_clock(observed_until))
    end = when(has_status(SOLD_OUT), col("updated_at")).otherwise(censored_at)
    hours = divide_toward_zero(calendar.seconds_between(col("created_at"), end), 3600)
    durations = slots.where(is_scheduled & (end >= col("created_at"))).withColumn(
        "hours", hours
    )

    sellouts = count_if(has_status(SOLD_OUT)).alias("sellouts")
    at_risk = col("rows_in_group") - col("rows_up_to") + col("rows_at")
    cumulative_window = Window.partitionBy("weekday").orderBy("hours")
    survival_prob = product((at_risk - col("sellouts")) / at_risk).over(
        cumulative_window
    )
    return (
        histogram(with_weekday(durations), ["weekday"], "hours", sellouts)
        .where(col("sellouts") > 0)
        .withColumns({"at_risk": at_risk, "still_open": survival_prob})
        .select("weekday", "hours", "at_risk", "sellouts", "still_open")
    )


def find_sellout_streaks(slots: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find streaks of consecutive weeks where all slots for a venue, weekday and time sold out."""
    group_keys = ["venue_id", "reservation_time"]
    sold_out_dates = (
        slots.where(known(*group_keys, "reservation_date"))
        .groupBy(*group_keys, "reservation_date")
        .agg(bool_and(has_status(SOLD_OUT)).alias("is_full"))
        .where("is_full")
    )
    # Gaps and islands: subtracting row_number weeks gives every date in a streak the same key.
    weekly_window = Window.partitionBy(*group_keys, "weekday").orderBy(
        "reservation_date"
    )
    streak_key = date_sub("reservation_date", row_number().over(weekly_window) * 7)
    return (
        with_weekday(sold_out_dates)
        .withColumn("run", streak_key)
        .groupBy(*group_keys, "weekday", "run")
        .agg(
            F.min("reservation_date").alias("first_date"),
            F.max("reservation_date").alias("last_date"),
            count("*").cast("int").alias("weeks"),
        )
        .where(col("weeks") >= min_weeks)
        .drop("weekday", "run")
    )
