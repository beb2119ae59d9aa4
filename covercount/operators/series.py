"""Gap filling for daily or monthly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(totals: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Add a zero-filled row for each missing period between a key's first and last period.

    ``totals`` has one row per key and period number, so the date range bounds the rows per key. The
    result stays partitioned by key, so windows over it need no further shuffle.
    """
    gap_end = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)) - 1
    exploded = totals.withColumn("_until", coalesce(gap_end, period_col)).withColumn(
        "_period", explode(sequence(period_col, "_until"))
    )
    is_original = col("_period") == col(period_col)
    value_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    return exploded.select(
        *keys,
        col("_period").alias(period_col),
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in value_cols),
    )
