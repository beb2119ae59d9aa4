"""Slot demand metrics computed from the columns of ``reservation_slots``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from covercount.functions.calendar import minutes_between
from covercount.functions.rounding import round_binary

# Weights of the three demand metrics in the preference score.
OCCUPANCY_WEIGHT = 0.5
SOLD_OUT_WEIGHT = 0.3
SPEED_WEIGHT = 0.2

# The speed score decays linearly from 100 when booking opens to 0 after this many minutes.
SPEED_HORIZON_MINUTES = 540


def seats_taken() -> Column:
    """Return capacity minus remaining seats, unclamped, or null if capacity is not positive."""
    capacity = col("max_capacity")
    return when(capacity > 0, capacity.cast("bigint") - col("remaining_capacity"))


def occupancy() -> Column:
    """Return ``seats_taken`` as a percentage of capacity."""
    return try_divide(seats_taken() * 100, "max_capacity")


def elapsed_minutes() -> Column:
    """Return minutes from ``created_at`` to ``updated_at``, a proxy for time to sell out."""
    return minutes_between(col("created_at"), col("updated_at"))


def minutes_under_horizon(minutes: Column) -> Column:
    """Return the speed horizon minus ``minutes``, or 0 if ``minutes`` exceeds it or is null."""
    return greatest(SPEED_HORIZON_MINUTES - minutes, lit(0))


def speed_score(minutes: Column) -> Column:
    """Return ``minutes_under_horizon`` as a percentage of the horizon.

    The score exceeds 100 when ``minutes`` is negative.
    """
    return minutes_under_horizon(minutes) * 100 / SPEED_HORIZON_MINUTES


def preference_score(
    occupancy_rate: Column, sold_out_rate: Column, speed: Column
) -> Column:
    """Combine three rounded percentages into a weighted score, usually from 0 to 10.

    Null or negative inputs are treated as 0.
    """
    return round_binary(unrounded_score(occupancy_rate, sold_out_rate, speed))


def unrounded_score(
    occupancy_rate: Column, sold_out_rate: Column, speed: Column
) -> Column:
    """Compute the preference score before rounding.

    The order of the floating-point additions affects the last bit, and therefore how ties round.
    """
    lower_bound = lit(0.0)
    weighted_sum = (
        greatest(occupancy_rate, lower_bound) * OCCUPANCY_WEIGHT
        + greatest(sold_out_rate, lower_bound) * SOLD_OUT_WEIGHT
        + greatest(speed, lower_bound) * SPEED_WEIGHT
    )
    return weighted_sum / 10
