"""Skew-safe running aggregates over ordered groups.

A window moves each group into a single task, which fails when one account or slot makes up a large
share of a table. ``OrderedGroups`` splits such groups into range buckets, runs the window within
each bucket and combines the results using one partial aggregate per bucket. The results match a
regular window's, and when no group is large the plan is a regular window.

    OrderedGroups.of(bookings, ["slot_id"], ["created_at", "reservation_id"]).scan(
        cumulative_seats=running_sum("party_size"), previous_created_at=previous("created_at")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    get,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from covercount.operators.joins import skew_safe_join

# Range bounds come from a random sample, spaced so that a bucket averages half a shuffle partition.
# MAX_SAMPLES limits all broadcast data: the bounds and the aggregates carried between buckets.
SAMPLES_PER_PARTITION = 8
SAMPLES_PER_BUCKET = 4
MIN_DRAWS = 64
MAX_SAMPLES = 1 << 16

_GROUP, _PIECE = "_group", "_piece"
# Bucket id for groups that are not split. Non-null so that it can be part of a join key.
_UNSPLIT_BUCKET = -1
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over an ordered group. Create one with the factory functions below.

    ``aggregate`` is the aggregate function; if omitted, the nearest non-null value is used.
    ``merge`` combines the result within a row's bucket with the one carried from other buckets.
    """

    value: Column
    merge: Callable[[Column, Column], Column]
    aggregate: Callable[[Column], Column] | None = None
    includes_row: bool = True
    backward: bool = False

    def along(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a regular window expression."""
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(desc if self.backward else asc, order_by))
            .rowsBetween(Window.unboundedPreceding, 0 if self.includes_row else -1)
        )
        if self.aggregate:
            return self.aggregate(self.value).over(window)
        return last(self.value, ignorenulls=True).over(window)

    def summary(self, position: Column) -> Column:
        """Return an expression that aggregates a whole bucket without requiring sorted input."""
        if self.aggregate:
            return self.aggregate(self.value)
        agg_func = min_by if self.backward else max_by
        return agg_func(self.value, when(self.value.isNotNull(), position))


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row, ignoring nulls."""
    return RunningAggregate(
        _to_column(value),
        lambda local, carry: coalesce(local + carry, local, carry),
        F.sum,
    )


def min_following(value: Column | str) -> RunningAggregate:
    """Return the minimum value over the following rows."""
    return RunningAggregate(
        _to_column(value), least, F.min, includes_row=False, backward=True
    )


def last_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(_to_column(value), coalesce)


def previous(value: Column | str) -> RunningAggregate:
    """Return the previous non-null value. Wrap the value in a struct to include nulls."""
    return RunningAggregate(_to_column(value), coalesce, includes_row=False)


def following(value: Column | str) -> RunningAggregate:
    """Return the next non-null value. Wrap the value in a struct to include nulls."""
    return RunningAggregate(
        _to_column(value), coalesce, includes_row=False, backward=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``. Successive scans share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cuts: _RangeBounds | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df``, reading the key and sort columns once to find the groups to split.

        ``order_by`` sorts ascending with nulls first and must be unique within a group. Null keys
        are grouped like any other value. Materialize ``df`` first if it is expensive to compute.
        """
        bounds = _sample_range_bounds(df, keys, order_by)
        if bounds is None:
            return cls(df, keys, order_by, None)
        return cls(
            _assign_buckets(df, keys, struct(*order_by), bounds), keys, order_by, bounds
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self._rows.drop(_PIECE)

    def rows_with(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join ``lookup_df`` onto ``rows`` on the group keys, without reshuffling the rows.

        Lookup rows are replicated to every bucket of a split group. Null keys never match.
        """
        if self._cuts is None:
            return self._rows.join(lookup_df, list(self._keys), "left")
        replicated = _replicate_per_bucket(lookup_df, self._keys, self._cuts)
        return self._rows.join(replicated, [*self._keys, _PIECE], "left").drop(_PIECE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows for both the result and subsequent scans."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add one column per named running aggregate."""
        if self._cuts is None:
            columns = {
                name: agg.along(self._keys, self._order) for name, agg in aggs.items()
            }
            return replace(self, _rows=self._rows.withColumns(columns))

        bucket_keys = [*self._keys, _PIECE]
        local = {
            name: agg.along(bucket_keys, self._order) for name, agg in aggs.items()
        }
        carried = {f"_carried_{name}": agg for name, agg in aggs.items()}
        merged = {
            name: agg.merge(col(name), col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        joined = skew_safe_join(
            self._rows.withColumns(local), broadcast(self._carry(carried)), bucket_keys
        )
        return replace(self, _rows=joined.withColumns(merged).drop(*carried))

    def _carry(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """For each bucket of a split group, aggregate the buckets that precede it in scan order."""
        position = struct(*self._order)
        partial_aggs = (
            self._rows.where(col(_PIECE) != _UNSPLIT_BUCKET)
            .groupBy(*self._keys, _PIECE)
            .agg(*(agg.summary(position).alias(name) for name, agg in aggs.items()))
        )
        carried = {
            name: replace(agg, value=col(name), includes_row=False).along(
                self._keys, [_PIECE]
            )
            for name, agg in aggs.items()
        }
        return partial_aggs.withColumns(carried)


class _RangeBounds(NamedTuple):
    """Range bounds for the groups that are large enough to split.

    ``groups`` maps each group's keys to an index, ``positions`` holds the bounds for each index,
    and ``most`` is the maximum number of bounds in any group.
    """

    groups: DataFrame
    positions: Column
    most: int


def _sample_range_bounds(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _RangeBounds | None:
    """Sample range bounds for the large groups, or return None if no group is large.

    Sampling only affects where groups are split, never which rows are aggregated. The bounds are
    collected once, so they are the same in every stage and task retry.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_samples = min(
        max(num_partitions * SAMPLES_PER_PARTITION, MIN_DRAWS), MAX_SAMPLES
    )
    row_hash = xxhash64(*keys, *order_by)
    samples = df.groupBy(pmod(row_hash, lit(num_samples))).agg(
        *(min_by(name, row_hash).alias(name) for name in (*keys, *order_by))
    )
    positions = sort_array(collect_list(struct(*order_by)))
    bounds = F.filter(positions, lambda _, index: (index + 1) % SAMPLES_PER_BUCKET == 0)
    large_groups = (
        samples.groupBy(*keys)
        .agg(
            count("*").alias("_draws"),
            to_json(bounds, _LOSSLESS_JSON_OPTIONS).alias("_json"),
        )
        .where(col("_draws") >= SAMPLES_PER_BUCKET)
        .toArrow()
    )
    if not large_groups.num_rows:
        return None
    indexed_groups = large_groups.select(keys).append_column(
        _GROUP, [range(large_groups.num_rows)]
    )
    bounds_json = lit(f"[{','.join(large_groups['_json'].to_pylist())}]")
    bounds_schema = ArrayType(ArrayType(df.select(*order_by).schema))
    return _RangeBounds(
        groups=spark.createDataFrame(indexed_groups),
        positions=from_json(bounds_json, bounds_schema, _LOSSLESS_JSON_OPTIONS),
        most=max(large_groups["_draws"].to_pylist()) // SAMPLES_PER_BUCKET,
    )


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], position: Column, bounds: _RangeBounds
) -> DataFrame:
    """Assign each row to a bucket by binary search over its group's range bounds.

    The bucket id is the number of bounds at or before the row, or ``_UNSPLIT_BUCKET`` if the group
    has none. The bounds are a literal to avoid copying them into every row. The search is a single
    expression because the optimizer would expand a chain of columns into exponentially many terms.
    """

    def search_step(bucket: Column, stride: Column) -> Column:
        is_bound_reached = (
            get(get(bounds.positions, _GROUP), bucket + stride - 1) <= position
        )
        return when(is_bound_reached, bucket + stride).otherwise(bucket)

    strides = lit([1 << power for power in reversed(range(bounds.most.bit_length()))])
    bounds_reached = F.aggregate(strides, lit(0), search_step)
    bucket = when(col(_GROUP).isNull(), _UNSPLIT_BUCKET).otherwise(bounds_reached)
    return (
        skew_safe_join(df, broadcast(bounds.groups), keys)
        .withColumn(_PIECE, bucket)
        .drop(_GROUP)
    )


def _replicate_per_bucket(
    df: DataFrame, keys: Sequence[str], bounds: _RangeBounds
) -> DataFrame:
    """Replicate each row once per bucket of its group."""
    bucket_ids = sequence(lit(0), size(get(bounds.positions, _GROUP)))
    bucket = explode(
        when(col(_GROUP).isNull(), lit([_UNSPLIT_BUCKET])).otherwise(bucket_ids)
    )
    return (
        skew_safe_join(df, broadcast(bounds.groups), keys)
        .withColumn(_PIECE, bucket)
        .drop(_GROUP)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
