"""Byte-level BPE encoding and decoding of documents."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from covercount.llm.arrays import to_list_array, list_offsets
from covercount.llm.backtracking import Codec
from covercount.llm.tasks import with_arrow_columns, sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def encode(
    docs: DataFrame, tokenizer: str | None = None, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``n_tokens`` columns without a shuffle.

    ``tokenizer`` is the path to a tokenizer JSON file and defaults to ``DEFAULT_TOKENIZER`` in the
    ``TOKENIZER_DIR`` directory. No special tokens are added, but any that appear literally in the
    text are encoded as their ids. ``decode_again`` also adds a ``decoded`` column in the same pass,
    for round-trip validation.

    Null text is treated as empty and has no tokens; invalid UTF-8 is treated as U+FFFD. Long texts
    are never truncated. Only ``text`` is read, so document ids may be null or duplicated. Empty
    input produces an empty result.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = get_codec().encode(texts)
        columns = {
            "token_ids": to_list_array(ids, offsets),
            "n_tokens": offsets[1:] - offsets[:-1],
        }
        return (
            {**columns, "decoded": get_codec().decode(ids, offsets)}
            if decode_again
            else columns
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if decode_again else ""
    )
    return with_arrow_columns(docs, encode_batch, schema, sanitize_text())


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. Empty input produces an empty result.
    """
    get_codec = broadcast_codec(df.sparkSession, tokenizer)

    def decode_batch(id_lists: pa.Array) -> dict:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return {"decoded": get_codec().decode(ids, list_offsets(id_lists))}

    return with_arrow_columns(df, decode_batch, "decoded string", "token_ids")


def broadcast_codec(spark: SparkSession, tokenizer: str | None) -> Callable[[], Codec]:
    """Broadcast a tokenizer definition and return a getter for the task-local codec.

    Each worker builds the lookup tables once. The much larger caches are scoped to the task,
    because workers are reused for other jobs.
    """
    path = (
        Path(tokenizer)
        if tokenizer
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    description = path.read_text(encoding="utf-8")
    # Fail fast on the driver, rather than in every task, if the tokenizer is unsupported.
    _build_codec(description)
    broadcast = spark.sparkContext.broadcast(description)
    task_cache = []

    def get_codec() -> Codec:
        if not task_cache:
            task_cache.append(_build_codec(broadcast.value).fresh())
        return task_cache[0]

    return get_codec


@lru_cache(maxsize=2)
def _build_codec(description: str) -> Codec:
    return Codec(description)
