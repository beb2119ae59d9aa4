"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from covercount.llm.bpe import DEFAULT_TOKENIZER
from covercount.plain_sql import load_plain_sql
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "12 34 !?",
    "a b c\x1cd\x85e",
    "É é İ ß 예약 🎂 é",
    "nul\x00byte",
    "it's <|endoftext|>  we'll\n\n\n  see <|endoftext|>",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_added_0 key row rest size node rank version block a.b found".split()
)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], doc_ids: Sequence = ()
) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    return table(
        spark,
        "doc_id long, text string",
        list(zip(doc_ids or range(len(texts)), texts)),
    )


def with_colliding_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the value "mine" for each of ``INTERNAL_COLUMN_NAMES`` and ``names``."""
    return df.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *names]}
    )


def preserves_colliding_columns(rows: list) -> bool:
    """Return whether ``INTERNAL_COLUMN_NAMES`` retain their ``with_colliding_columns`` values."""
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate ``count`` random words."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate a line of ``count`` space-separated random words."""
    return " ".join(words(rng, count, alphabet))


def tokenizer_file() -> Path:
    """Return the path to the default tokenizer file."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@cache
def library_tokenizer() -> Tokenizer:
    """Load the default tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(tokenizer_file()))


def assert_matches_corpus_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result matches the named SQL query on documents and pages in ``data_dir``."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        assert_same_rows(
            result_df, connection.sql(load_plain_sql(query_name)).to_arrow_table()
        )


def reference_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
