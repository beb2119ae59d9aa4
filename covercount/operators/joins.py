"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

# Maximum number of values that ``broadcast_if_small`` broadcasts: about 100 MB as a hash table.
MAX_BROADCAST_VALUES = 2_000_000


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` onto ``df`` on potentially skewed keys, using null-safe equality.

    Use this instead of ``join`` when ``lookup_df`` is aggregated by the join keys. AQE splits a
    skewed partition only if both sides of the join read directly from a shuffle, and a regular join
    would run inside the aggregation's stage. A null-safe join gets its own shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join for a small all-numeric DataFrame, or a sort-merge join for a large one.

    Spark's size estimates can shuffle a huge table to join a modest one, or broadcast the wrong
    side because they ignore an ``explode``. DataFrames with non-numeric columns get no hint, since
    strings have unbounded size. Pass a known upper bound as ``max_row_count`` to skip the count.
    """
    if not all(isinstance(field.dataType, NumericType) for field in df.schema):
        return df
    row_count = df.count() if max_row_count is None else max_row_count
    is_small = row_count * len(df.columns) <= MAX_BROADCAST_VALUES
    return df.hint("broadcast" if is_small else "merge")


def with_total(
    df: DataFrame, value: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` per ``by`` group, or over all rows by default.

    A window would give the same result but move each group into a single task.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias(name))
    return (
        skew_safe_join(df, totals, by) if by else df.withColumn(name, totals.scalar())
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
