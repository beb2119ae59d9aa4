"""Run NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from covercount.llm.columns import with_struct_fields
from covercount.session import ship_package

SLICE_BYTES = 2 << 20

# Minimum size estimate per row, since even an empty text needs working memory.
_MIN_ROW_BYTES = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the package to the executors and limit Arrow batches to ``SLICE_BYTES``.

    Spark's default batch holds up to 64 MB, and executors keep several copies of it off-heap. The
    limit does not affect results, and an existing session setting is preserved.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``inputs``.

    ``compute`` returns a dict of arrays keyed by column name. Each call receives whole rows holding
    about ``slice_bytes`` of the first input, and its result is streamed back immediately. The other
    columns never leave the JVM.
    """
    configure_text_processing(df.sparkSession)
    fields = list(to_arrow_type(DataType.fromDDL(schema)))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for row_slice in iter_slices(arguments[0], slice_bytes):
                columns = compute(*(argument[row_slice] for argument in arguments))
                arrays = [
                    _as_array(columns[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(_as_column(value).alias(f"_{i}") for i, value in enumerate(inputs))
    )
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in every filter
    # on its result.
    compute_udf = arrow_udf(compute_slices, schema).asNondeterministic()
    return with_struct_fields(df, compute_udf(input_struct))


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into consecutive slices exceeding ``slice_bytes`` by at most one row."""
    is_list = isinstance(values, pa.ListArray | pa.LargeListArray)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)
    sizes = sizes.clip(min=_MIN_ROW_BYTES)
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _as_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
