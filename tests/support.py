"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.pandas.types import from_arrow_schema

from covercount.plain_sql import load_plain_sql
from covercount.sources.schemas import SCHEMAS, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named source table.

    Omitted columns default to null, except the first, which defaults to the 1-based row number.
    """
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_dataframe(
    spark: SparkSession, table: str, rows: Sequence[dict] = ()
) -> DataFrame:
    """Build a source table as a DataFrame, with the same defaults as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table, rows), to_ddl(SCHEMAS[table]))


def write_extract(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """The rows, except that computing ``column`` fails inside a task with "simulated outage"."""
    value = col(column)
    error = raise_error(concat(lit("simulated outage at "), value.cast("string")))
    return df.withColumn(column, when(value.isNotNull(), error).otherwise(value))


def read_file_contents(directory: Path) -> dict[str, bytes]:
    """Read all files under ``directory`` except ``.crc`` checksums, keyed by relative path."""
    files = (
        path
        for path in directory.rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the extract's tables as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the output of the named SQL file."""
    assert_same_rows(result_df, run_sql(load_plain_sql(query_name), data_dir))


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        result_df.schema.simpleString() == expected_schema.simpleString()
    ), expected_schema
    actual_rows = _sorted_rows(result_df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
