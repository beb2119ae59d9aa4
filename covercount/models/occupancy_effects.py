"""Effects of venue, weekday and time of day on slot occupancy.

The model is a ridge regression with one effect per venue, weekday and time. There are too many
venues for a coefficient vector, but each venue's effect has a closed form given the calendar
effects. Only the calendar effects are solved for, using the conjugate gradient method. Each
iteration is one distributed pass over the venues, and vector length is bounded by the number of
possible weekdays and times.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, expr, struct

from covercount.functions.basics import constant_array, known, sums
from covercount.functions.scores import occupancy
from covercount.report.demand import with_weekday
from covercount.storage.scratch import materialize

TOLERANCE = 1e-9
MAX_STEPS = 1000

# Maximum length of a vector collected to the driver and sent back to the executors. Allows one
# seating per second of a 28-hour day on every weekday.
MAX_SEATINGS = 7 * 28 * 3600

_SEATING_KEYS = ["weekday", "reservation_time"]


def fit_occupancy_effects(slots: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return the slot count and the overall mean plus effect for each ``factor`` and ``level``.

    The effects minimise squared error with L2 regularisation of strength ``penalty``. Raises an
    error if there are more than ``MAX_SEATINGS`` (weekday, time) pairs or the solver does not
    converge.
    """
    cells = materialize(
        with_weekday(slots)
        .withColumn("occupancy", occupancy())
        .where(known("occupancy", "venue_id", *_SEATING_KEYS))
        .groupBy("venue_id", *_SEATING_KEYS)
        .agg(count("*").alias("slots"), *sums("occupancy"))
    )
    totals = _SeatingTotals(cells)
    venues = materialize(_aggregate_by_venue(cells, totals, penalty))

    def matvec(effects: np.ndarray) -> np.ndarray:
        seating_effects = totals.combine(effects)
        absorbed = _sum_absorbed_by_venue_effects(
            _with_calendar_effect_sum(venues, seating_effects), "pull"
        )
        return (
            totals.per_level(totals.slots * seating_effects - absorbed)
            + penalty * effects
        )

    rhs = totals.per_level(
        totals.excess - _sum_absorbed_by_venue_effects(venues, "excess")
    )
    diagonal = totals.per_level(totals.slots) + penalty
    effects = _solve_conjugate_gradient(matvec, rhs, diagonal)

    venue_effects = _with_calendar_effect_sum(
        venues, totals.combine(effects)
    ).selectExpr(
        "'venue' AS factor",
        "venue_id AS level",
        "slots",
        "(excess - pull) * shrinkage AS effect",
    )
    return venue_effects.unionByName(
        totals.level_rows(slots.sparkSession, effects)
    ).select(
        "factor",
        "level",
        "slots",
        (col("effect") + totals.mean).alias("adjusted_occupancy"),
    )


class _SeatingTotals:
    """Totals across all venues for each seating, i.e. each (weekday, time) pair.

    Vectors indexed by level hold the weekdays first, followed by the times.
    """

    def __init__(self, cells: DataFrame) -> None:
        totals = cells.groupBy(*_SEATING_KEYS).agg(*sums("slots", "occupancy"))
        if (seating_count := totals.count()) > MAX_SEATINGS:
            raise ValueError(
                f"{seating_count} distinct seatings; is reservation_time a time of day?"
            )
        totals = totals.toArrow()
        weekdays, times, self.slots, occupancy_sums = (
            column.to_numpy() for column in totals.columns
        )
        self.mean = float(occupancy_sums.sum() / max(self.slots.sum(), 1))
        self.excess = occupancy_sums - self.mean * self.slots
        self.numbered = totals.select(_SEATING_KEYS).append_column(
            "seating", [np.arange(len(totals))]
        )
        self._weekdays, self._weekday_of = np.unique(weekdays, return_inverse=True)
        self._times, self._time_of = np.unique(times, return_inverse=True)

    def combine(self, effects: np.ndarray) -> np.ndarray:
        """Return the sum of the weekday and time effects for each seating."""
        return effects[self._weekday_of] + effects[len(self._weekdays) + self._time_of]

    def per_level(self, values: np.ndarray) -> np.ndarray:
        """Sum per-seating values by level."""
        weekday_sums = np.bincount(self._weekday_of, values)
        return np.concatenate([weekday_sums, np.bincount(self._time_of, values)])

    def level_rows(self, spark: SparkSession, effects: np.ndarray) -> DataFrame:
        """Return one row per level with its slot count and effect."""
        columns = {
            "factor": np.repeat(
                ["weekday", "time"], [len(self._weekdays), len(self._times)]
            ),
            "level": np.concatenate([self._weekdays, self._times]),
            "slots": self.per_level(self.slots).astype("int64"),
            "effect": effects,
        }
        return spark.createDataFrame(pa.table(columns))


def _aggregate_by_venue(
    cells: DataFrame, totals: _SeatingTotals, penalty: float
) -> DataFrame:
    """Return one row per venue with slot counts for its ``seatings`` and its ``excess`` occupancy."""
    seating_lookup = cells.sparkSession.createDataFrame(totals.numbered)
    return (
        cells.join(seating_lookup, _SEATING_KEYS)
        .groupBy("venue_id")
        .agg(
            collect_list(struct("seating", "slots")).alias("seatings"),
            *sums("slots", "occupancy"),
        )
        .withColumn("excess", col("occupancy") - col("slots") * totals.mean)
        .withColumn("shrinkage", 1 / (col("slots") + penalty))
    )


def _with_calendar_effect_sum(
    venues: DataFrame, seating_effects: np.ndarray
) -> DataFrame:
    """Add ``pull``, the sum of the calendar effects over the venue's slots."""
    return venues.withColumn("effects", constant_array(seating_effects)).selectExpr(
        "*",
        "aggregate(seatings, 0D, (pull, s) -> pull + s.slots * effects[s.seating]) AS pull",
    )


def _sum_absorbed_by_venue_effects(venues: DataFrame, value_col: str) -> np.ndarray:
    """Sum the portion of ``value_col`` absorbed by the venue effects for each seating."""
    totals = (
        venues.selectExpr(f"{value_col} * shrinkage AS per_slot", "seatings")
        .selectExpr("per_slot", "inline(seatings)")
        .groupBy("seating")
        .agg(expr("sum(slots * per_slot) AS total"))
    )
    return totals.toArrow().sort_by("seating")["total"].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, preconditioned by ``diagonal``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = residual @ direction
    threshold = error * TOLERANCE**2
    for _ in range(MAX_STEPS):
        if error <= threshold:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + direction * error / previous_error
    raise RuntimeError(f"the occupancy effects did not converge in {MAX_STEPS} steps")
