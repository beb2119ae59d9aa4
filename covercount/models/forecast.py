"""Daily visitor forecasts per venue.

Each forecast is a recency-weighted median of the venue's history for the same weekday, scaled by
holiday and holiday-eve factors estimated across all venues. The median minimises absolute error
and is robust to outliers such as banquets.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_date,
    when,
)

from covercount.analytics.demand_patterns import with_day_kind
from covercount.report.visitors import successful


def count_daily_visitors(reservations: DataFrame) -> DataFrame:
    """Count ``visitors`` per venue and ``reservation_date``, omitting days with no visitors."""
    bookings = successful(reservations, "venue_id", "reservation_date").where(
        "party_size > 0"
    )
    visitors = F.sum("party_size").alias("visitors")
    return bookings.groupBy("venue_id", "reservation_date").agg(visitors)


def forecast_visitors(
    reservations: DataFrame,
    holidays: DataFrame,
    first_day: date,
    horizon_days: int = 28,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Compute a ``forecast`` per venue and ``reservation_date`` from visits before ``first_day``.

    A past day's weight halves every ``half_life_weeks``. Days without visitors count as 0 unless
    they precede the venue's first visit. They need no explicit rows because the total weight is
    the sum of a geometric series.
    """
    history = count_daily_visitors(reservations).where(
        col("reservation_date") < first_day
    )
    day_factor = _day_kind_factor(history, holidays)
    offset = datediff("reservation_date", lit(first_day))
    decay = 0.5 ** (1 / half_life_weeks)
    weekday = pmod(offset, lit(7))
    weeks_open = floor(
        (weekday - F.min(offset).over(Window.partitionBy("venue_id"))) / 7
    )
    weight = (1 - decay) * F.pow(decay, (weekday - offset) / 7 - 1)
    level_desc_window = Window.partitionBy("venue_id", weekday).orderBy(desc("level"))
    medians = (
        F.max(when((weekday == day) & (col("share_at_least") > 0.5), col("level")))
        for day in range(7)
    )
    venue_medians = (
        with_day_kind(history, holidays)
        .withColumn("level", try_divide("visitors", day_factor))
        .withColumn(
            "share_at_least",
            F.sum(weight).over(level_desc_window) / (1 - decay**weeks_open),
        )
        .groupBy("venue_id")
        .agg(array(*medians).alias("medians"))
    )
    horizon = sequence(lit(first_day), lit(first_day + timedelta(horizon_days - 1)))
    baseline = coalesce(get("medians", weekday), lit(0.0))
    venue_dates = venue_medians.withColumn("reservation_date", explode(horizon))
    return with_day_kind(venue_dates, holidays).select(
        "venue_id", "reservation_date", (baseline * day_factor).alias("forecast")
    )


def backtest(
    reservations: DataFrame,
    holidays: DataFrame,
    first_day: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return the forecast and ``actual`` visitors for each venue and ``visit_date``."""
    actuals = count_daily_visitors(reservations).where(
        col("reservation_date") >= first_day
    )
    return (
        forecast_visitors(reservations, holidays, first_day, horizon_days)
        .join(actuals, ["venue_id", "reservation_date"], "left")
        .selectExpr(
            "venue_id",
            "reservation_date AS visit_date",
            "coalesce(visitors, 0) AS actual",
            "forecast",
        )
    )


def _day_kind_factor(history: DataFrame, holidays: DataFrame) -> Column:
    """Estimate each ``day_kind``'s visitor ratio to ordinary same weekdays within four weeks."""
    daily_totals = history.groupBy("reservation_date").agg(
        F.sum("visitors").alias("visitors")
    )
    same_weekday_window = (
        Window.partitionBy(F.weekday("reservation_date"))
        .orderBy(unix_date("reservation_date"))
        .rangeBetween(-28, 28)
    )
    is_ordinary = col("day_kind") == "ordinary"
    ratios = (
        with_day_kind(daily_totals, holidays)
        .withColumn(
            "expected",
            avg(when(is_ordinary, col("visitors"))).over(same_weekday_window),
        )
        .where(~is_ordinary & col("expected").isNotNull())
        .groupBy("day_kind")
        .agg(F.round(F.sum("visitors") / F.sum("expected"), 12))
    )
    factor = lit(1.0)
    for kind, ratio in ratios.collect():
        factor = when(col("day_kind") == kind, ratio).otherwise(factor)
    return factor
