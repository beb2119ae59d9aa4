"""Source column profiling, used to monitor inconsistent free text and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from covercount.functions.basics import sketch_merge_key, sum_or_zero
from covercount.functions.rounding import round_fraction
from covercount.operators.joins import with_total
from covercount.report.customers import compute_raw_label_shares, count_raw_labels


def compute_value_frequencies(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the count and percentage of each raw value in the string ``columns``, including null."""
    counts = (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )
    return with_total(counts, "row_count", "total_rows", ["column_name"]).select(
        concat(lit(f"{table_name}."), "column_name").alias("source_column"),
        "raw_value",
        "row_count",
        round_fraction(col("row_count") * 100, col("total_rows")).alias("ratio"),
    )


def audit_label_rounding(users: DataFrame) -> DataFrame:
    """Compare each label's published ratio with its unrounded ratio.

    ``hidden_users`` counts users whose raw value has a share that rounds to 0 before labels are merged.
    """
    user_count = F.sum("user_count")
    return (
        compute_raw_label_shares(count_raw_labels(users))
        .groupBy("attribute", "label")
        .agg(
            user_count.alias("user_count"),
            count("*").alias("spellings"),
            (user_count * 100 / F.max("all_users")).alias("true_ratio"),
            (F.sum("tenths") / 10.0).alias("published_ratio"),
            sum_or_zero(when(col("tenths") == 0, col("user_count"))).alias(
                "hidden_users"
            ),
        )
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for all atomic columns in one scan.

    Distinct counts use HyperLogLog sketches with a standard error under 1%.
    """
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    sketches = df.groupBy(sketch_merge_key()).agg(
        array(*map(_build_column_sketch, atomic_cols)).alias("sketches")
    )
    profile_exprs = (
        _build_profile_struct(name, col("sketches")[index])
        for index, name in enumerate(atomic_cols)
    )
    profiles = sketches.agg(array(*profile_exprs).alias("profiles"))
    return profiles.select(lit(table_name).alias("source_table"), inline("profiles"))


def _build_column_sketch(name: str) -> Column:
    """Aggregate a column into its row count, null count and HyperLogLog sketch.

    Values are hashed first because the sketch does not support dates and ignores empty strings.
    """
    value_hash = when(col(name).isNotNull(), xxhash64(name))
    return struct(
        count("*").alias("rows"),
        count_if(col(name).isNull()).alias("nulls"),
        hll_sketch_agg(value_hash, 14).alias("values"),
    )


def _build_profile_struct(name: str, sketch: Column) -> Column:
    return struct(
        lit(name).alias("column_name"),
        sum_or_zero(sketch["rows"]).alias("total_rows"),
        sum_or_zero(sketch["nulls"]).alias("null_rows"),
        hll_sketch_estimate(hll_union_agg(sketch["values"])).alias("distinct_values"),
    )
