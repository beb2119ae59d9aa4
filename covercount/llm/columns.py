"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unused_column_name(df)
    packed_df = df.withColumn(temp_name, struct_col)
    return _flatten_struct(
        packed_df, temp_name, packed_df.schema[temp_name].dataType.names
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``join_key`` and the first column of ``lookup_df``, adding its remaining columns."""
    temp_name = unused_column_name(df, lookup_df)
    lookup_key, *fields = lookup_df.columns
    packed_df = lookup_df.select(struct("*").alias(temp_name))
    return _flatten_struct(
        df.join(packed_df, join_key == col(temp_name)[lookup_key], how),
        temp_name,
        fields,
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that is not used by any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_added_{suffix}") not in existing_names
    )


def _flatten_struct(df: DataFrame, struct_name: str, fields: list[str]) -> DataFrame:
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
