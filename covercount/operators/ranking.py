"""Exact ranks and percentiles computed from value counts, avoiding a full sort of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from covercount.operators.joins import skew_safe_join


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return counts and any ``extra_aggs`` per group and distinct value of ``value_col``.

    ``rows_at`` is the value's count, ``rows_up_to`` the inclusive cumulative count and
    ``rows_in_group`` the group total. Intended for integers such as days, minutes or seats: a
    group's distinct values go to a single task, so cardinality should not grow with the row count.
    """
    window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("rows_at"), *extra_aggs)
    return counts.withColumns(
        {
            "rows_up_to": F.sum("rows_at").over(window.orderBy(value_col)),
            "rows_in_group": F.sum("rows_at").over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ``histogram`` to its nearest-rank percentile, at ``ceil(n * percent / 100)``."""
    is_rank_reached = col("rows_up_to") * 100 >= col("rows_in_group") * percent
    return F.min(when(is_rank_reached, col(value_col)))


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a greater ``value_col``."""
    rank = (col("rows_in_group") - col("rows_up_to") + 1).cast("int")
    ranks = histogram(df, keys, value_col).select(*keys, value_col, rank.alias("rank"))
    return skew_safe_join(df, ranks, [*keys, value_col])


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)
