"""Sellout and cancellation prediction.

Both models train on rows dated before a cutoff and score the remaining rows, returning each
prediction with the actual outcome.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log1p, month, weekday

from covercount.analytics.demand_patterns import with_day_kind
from covercount.functions.basics import known
from covercount.functions.calendar import hour_of, lead_days
from covercount.functions.status import CANCELLED, SOLD_OUT, SUCCESS, has_status
from covercount.models.classifier import FeatureSpec, fit_and_score

# Channels are free text, so they are hashed. The common ones do not collide at this bucket count.
CHANNEL_BUCKETS = 23


def predict_sellouts(slots: DataFrame, holidays: DataFrame, cutoff: date) -> DataFrame:
    """Predict each slot's sellout probability using only features available when it opens."""
    capacity = col("max_capacity")
    features = FeatureSpec(
        numbers=[
            _clamp(capacity, 1),
            log1p(_clamp(capacity, 200)),
            _clamp(lead_days(), 60),
            *((col("day_kind") == kind).cast("int") for kind in ("holiday", "eve")),
        ],
        categories=[
            (weekday("reservation_date"), 7),
            (month("reservation_date"), 12),
            (hour_of(col("reservation_time")), 24),
        ],
        track_records=[["venue_id"], ["venue_id", "reservation_time"]],
    )
    dated_slots = with_day_kind(slots.where(known("reservation_date")), holidays)
    return fit_and_score(
        dated_slots.withColumn("sold_out", has_status(SOLD_OUT)),
        kept=["slot_id", "reservation_date"],
        label="sold_out",
        is_training=col("reservation_date") < cutoff,
        features=features,
    )


def predict_cancellations(reservations: DataFrame, cutoff: date) -> DataFrame:
    """Predict each accepted booking's cancellation probability from booking-time features."""
    features = FeatureSpec(
        numbers=[
            _clamp(lead_days(), 60),
            _clamp(col("party_size"), 8),
            known("created_at").cast("int"),
            known("rebooked_from").cast("int"),
        ],
        categories=[
            (weekday("reservation_date"), 7),
            (F.hash("channel"), CHANNEL_BUCKETS),
        ],
        track_records=[["user_id"], ["venue_id"]],
    )
    is_accepted = col("status").isin(SUCCESS, CANCELLED) & known("reservation_date")
    return fit_and_score(
        reservations.where(is_accepted).withColumn("cancelled", has_status(CANCELLED)),
        kept=["reservation_id", "reservation_date"],
        label="cancelled",
        is_training=col("reservation_date") < cutoff,
        features=features,
    )


def _clamp(value: Column, max_value: int) -> Column:
    """Clamp to ``[0, max_value]`` so data entry errors cannot dominate the fit. Null becomes 0."""
    return least(greatest(value, lit(0)), lit(max_value))
