"""Bootstrap confidence intervals for each venue's time-of-day scores.

The slots of a seating (venue and time) are split into blocks that each fit in one task. Using
shared seeds, each block computes its share of a resample's draws and samples that many of its own
slots. The combined draws form an exact resample of the whole seating, regardless of its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from covercount.functions import scores
from covercount.functions.basics import sums
from covercount.functions.status import SOLD_OUT, has_status
from covercount.operators.joins import skew_safe_join
from covercount.operators.ordered import OrderedGroups, running_sum
from covercount.session import ship_package
from covercount.storage.scratch import materialize

# Scores within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9

_SEATING_KEYS = ["venue_id", "reservation_time"]
_SCORE_TERMS = ["occupancy", "rated", "sold_out", "speed"]


def bootstrap_score_confidence(
    slots: DataFrame, num_resamples: int = 1000, seed: int = 0, block_slots: int = 2000
) -> DataFrame:
    """Compute the unrounded ``score``, its 95% interval and ``top_chance`` per venue and time.

    ``top_chance`` is the fraction of resamples in which no other time at the venue scores higher.
    Null venues and times are valid grouping keys. Draws are deterministic for the same slots and
    ``seed``.
    """
    ordered = OrderedGroups.of(_compute_score_terms(slots), _SEATING_KEYS, ["slot_id"])
    numbered_slots = materialize(ordered.scan(number=running_sum(lit(1))).rows)
    seating_totals = numbered_slots.groupBy(*_SEATING_KEYS).agg(
        count("*").alias("slots"), *sums(*_SCORE_TERMS)
    )
    slots_with_counts = skew_safe_join(
        numbered_slots,
        seating_totals.select(*_SEATING_KEYS, "slots"),
        _SEATING_KEYS,
        "inner",
    )
    resampled_sums = _compute_resampled_sums(
        slots_with_counts, num_resamples, seed, block_slots
    )
    resampled_scores = materialize(
        resampled_sums.select(
            *_SEATING_KEYS, transform("sums", _score_from_totals).alias("drawn")
        )
    )

    max_scores = (
        resampled_scores.select(
            "venue_id", posexplode("drawn").alias("resample", "best")
        )
        .groupBy("venue_id", "resample")
        .agg(F.max("best").alias("best"))
        .groupBy("venue_id")
        .agg(_collect_by_resample(col("best")).alias("best"))
    )
    is_top_score = zip_with(
        "drawn", "best", lambda score, best: score >= best - TIE_TOLERANCE
    )
    sorted_scores = sort_array("drawn")
    tail_size = num_resamples // 40
    scores_with_max = skew_safe_join(
        resampled_scores, max_scores, ["venue_id"], "inner"
    )
    return skew_safe_join(
        scores_with_max, seating_totals, _SEATING_KEYS, "inner"
    ).select(
        *_SEATING_KEYS,
        "slots",
        _score_from_totals(struct(*_SCORE_TERMS)).alias("score"),
        get(sorted_scores, tail_size).alias("score_low"),
        get(sorted_scores, num_resamples - 1 - tail_size).alias("score_high"),
        (size(array_remove(is_top_score, False)) / num_resamples).alias("top_chance"),
    )


def _compute_score_terms(slots: DataFrame) -> DataFrame:
    """Compute each slot's contribution to the totals used for scoring."""
    occupancy = scores.occupancy()
    is_sold_out = has_status(SOLD_OUT)
    terms = (
        coalesce(occupancy, lit(0)),
        occupancy.isNotNull(),
        is_sold_out.cast("int") * 100,
        scores.speed_score(when(is_sold_out, scores.elapsed_minutes())),
    )
    term_columns = (
        term.cast("double").alias(name) for term, name in zip(terms, _SCORE_TERMS)
    )
    return slots.select(*_SEATING_KEYS, "slot_id", *term_columns)


def _score_from_totals(totals: Column) -> Column:
    rates = (totals[name] / col("slots") for name in ("sold_out", "speed"))
    return scores.unrounded_score(
        try_divide(totals["occupancy"], totals["rated"]), *rates
    )


def _collect_by_resample(value: Column) -> Column:
    """Collect values into an array ordered by ``resample``."""
    return sort_array(collect_list(struct("resample", value.alias("value"))))["value"]


def _compute_resampled_sums(
    numbered_slots: DataFrame, num_resamples: int, seed: int, block_slots: int
) -> DataFrame:
    """Return one row per seating with the ``sums`` of the score terms for each resample."""

    def resample(block: pa.Table) -> pa.Table:
        return _resample_block(num_resamples, block_slots, block)

    def resample_blocks(df: DataFrame) -> DataFrame:
        term_fields = ", ".join(f"{name}: double" for name in _SCORE_TERMS)
        schema = f"venue_id long, reservation_time int, slots long, sums array<struct<{term_fields}>>"
        return (
            df.withColumn(
                "seed", shiftrightunsigned(xxhash64(lit(seed), *_SEATING_KEYS), 1)
            )
            .withColumn("block", floor((col("number") - 1) / block_slots))
            .groupBy(*_SEATING_KEYS, "block")
            .applyInArrow(resample, schema)
        )

    ship_package(numbered_slots.sparkSession)
    is_single_block = col("slots") <= block_slots
    multi_block_sums = (
        resample_blocks(numbered_slots.where(~is_single_block))
        .select(*_SEATING_KEYS, "slots", posexplode("sums").alias("resample", "part"))
        .groupBy(*_SEATING_KEYS, "slots", "resample")
        .agg(*(F.sum(f"part.{name}").alias(name) for name in _SCORE_TERMS))
        .groupBy(*_SEATING_KEYS, "slots")
        .agg(_collect_by_resample(struct(*_SCORE_TERMS)).alias("sums"))
    )
    return resample_blocks(numbered_slots.where(is_single_block)).union(
        multi_block_sums
    )


def _resample_block(num_resamples: int, block_slots: int, block: pa.Table) -> pa.Table:
    """Sum the score terms of the slots drawn from this block for each resample."""
    block = block.sort_by("number")
    seed, slot_count, block_index = (
        block[name][0].as_py() for name in ("seed", "slots", "block")
    )
    draw_counts = np.full(num_resamples, slot_count)
    low = 0
    high = -(-slot_count // block_slots)
    while high - low > 1:
        mid = (low + high) // 2
        left_fraction = (
            (mid - low)
            * block_slots
            / (min(high * block_slots, slot_count) - low * block_slots)
        )
        left_counts = np.random.default_rng([seed, low, high]).binomial(
            draw_counts, left_fraction
        )
        draw_counts, low, high = (
            (left_counts, low, mid)
            if block_index < mid
            else (draw_counts - left_counts, mid, high)
        )

    sampled_indices = np.random.default_rng([seed, low, high]).integers(
        len(block), size=draw_counts.sum()
    )
    resample_ids = np.repeat(np.arange(num_resamples), draw_counts)
    totals = [
        np.bincount(
            resample_ids, block[name].to_numpy()[sampled_indices], num_resamples
        )
        for name in _SCORE_TERMS
    ]
    resample_sums = pa.StructArray.from_arrays(totals, _SCORE_TERMS)
    seating_row = block.select([*_SEATING_KEYS, "slots"])[:1]
    return seating_row.append_column(
        "sums", pa.ListArray.from_arrays([0, num_resamples], resample_sums)
    )
