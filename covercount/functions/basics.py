"""General-purpose column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    get,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
)


def known(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in col_names))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, treating null as false."""
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sums(*col_names: str) -> list[Column]:
    """Return a ``sum_or_zero`` aggregate for each column, aliased to the column's name."""
    return [sum_or_zero(name).alias(name) for name in col_names]


def sketch_merge_key(num_buckets: int = 256) -> Column:
    """Return a grouping key for merging sketches in two stages, avoiding a single-task merge."""
    return pmod(spark_partition_id(), lit(num_buckets))


def constant_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles.

    JSON sends all values to the JVM in one call, whereas ``lit`` makes several calls per element.
    """
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def median_of_sorted(values: Column) -> Column:
    """Return a sorted array's median, or null if empty. Even lengths average the middle two."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
