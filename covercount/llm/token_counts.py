"""Count tokens per section or field, encoding each document once as a whole.

Encoding sections separately would produce different tokens from those a model sees. Instead, each
token is mapped to its character span and joined to the sections. When a token crosses a boundary,
an attribution rule selects the character that determines its section.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct

from covercount.llm.arrays import (
    to_list_array,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from covercount.llm.backtracking import Codec
from covercount.llm.bpe import broadcast_codec
from covercount.llm.tasks import with_arrow_columns, sanitize_text

# Section delimiter patterns. Each delimiter belongs to the section that it ends.
PARAGRAPH_END = r"\n\s*"
SENTENCE_END = r"[.!?]\s+|\n\s*"

# Each rule maps a token's first and last character positions to the position used for attribution.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last + 1) // 2,
    "last": lambda first, last: last,
}

_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long,"
    " sections array<struct<start: int, end: int, n_tokens: int>>"
)
_SLICE_BYTES = 1 << 20


def count_tokens_by_section(
    docs: DataFrame,
    section_end: str = PARAGRAPH_END,
    rule: str = "middle",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens like ``count_tokens_by_span``, splitting each text on the regex ``section_end``.

    Sections cover the whole text, so their counts sum to ``n_tokens``. Empty text has no sections.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer)
    pattern = re.compile(section_end)
    _validate_rule(rule)

    def count_tokens(texts: pa.Array) -> dict:
        starts, ends, section_counts = [], [], []
        for text in texts.to_pylist():
            boundaries = sorted(
                {0, len(text), *(match.end() for match in pattern.finditer(text))}
            )
            starts += boundaries[:-1]
            ends += boundaries[1:]
            section_counts.append(len(boundaries) - 1)
        spans = np.array([starts, ends], np.int64)
        return _assign_tokens_to_spans(
            get_codec(), rule, texts, spans, lengths_to_offsets(section_counts)
        )

    return with_arrow_columns(
        docs, count_tokens, _SCHEMA, sanitize_text(), slice_bytes=_SLICE_BYTES
    )


def count_tokens_by_span(
    docs: DataFrame,
    spans: Column | str,
    rule: str = "middle",
    tokenizer: str | None = None,
    text: Column | str = "text",
) -> DataFrame:
    """Add the total ``n_tokens`` and a ``sections`` array with the token count of each span.

    ``spans`` is an array of ``start`` (inclusive) and ``end`` (exclusive) offsets, in 0-based code
    points. Spans may overlap or leave gaps. A token counts toward every span that contains its
    ``first``, ``middle`` or ``last`` character, depending on ``rule``; even-length tokens use the
    later middle character. ``n_crossing`` counts tokens that cross a span boundary, and
    ``n_unassigned`` counts tokens attributed to no span.

    Null text is treated as empty, and long texts are not truncated. Spans are clipped to the text;
    a null bound is treated as 0, and a null array as empty. Ids are not read, so duplicate rows are
    allowed. Empty input produces an empty result.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer)
    _validate_rule(rule)

    def count_tokens(texts: pa.Array, span_lists: pa.Array) -> dict:
        bounds = [
            pc.struct_field(span_lists.flatten(), name).fill_null(0)
            for name in ("start", "end")
        ]
        spans = np.array([bound.to_numpy() for bound in bounds], np.int64)
        return _assign_tokens_to_spans(
            get_codec(), rule, texts, spans, list_offsets(span_lists)
        )

    return with_arrow_columns(
        docs,
        count_tokens,
        _SCHEMA,
        sanitize_text(text),
        spans,
        slice_bytes=_SLICE_BYTES,
    )


def count_tokens_by_field(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
    tokenizer: str | None = None,
) -> DataFrame:
    """Concatenate ``fields`` and apply ``count_tokens_by_span`` with one span per field.

    Null fields are treated as empty. Tokens attributed to a separator count as unassigned.
    """
    values = [sanitize_text(field) for field in fields]
    spans, start = [], lit(0)
    for value in values:
        end = start + length(value)
        spans.append(struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return count_tokens_by_span(
        df, array(*spans), rule, tokenizer, concat_ws(separator, *values)
    )


def _validate_rule(rule: str) -> None:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")


def _assign_tokens_to_spans(
    codec: Codec,
    rule: str,
    texts: pa.Array,
    spans: np.ndarray,
    span_offsets: np.ndarray,
) -> dict:
    """Assign tokens to spans using character offsets into the concatenated texts."""
    token_ids, token_offsets = codec.encode(texts)
    data, byte_offsets = flatten_bytes(texts)
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    token_byte_offsets = lengths_to_offsets(codec.token_lengths[token_ids])
    first = char_offsets[token_byte_offsets[:-1] + 1] - 1
    last = char_offsets[token_byte_offsets[1:]] - 1

    text_starts = char_offsets[byte_offsets]
    row_indices = offsets_to_row_indices(span_offsets)
    spans = np.maximum.accumulate(
        spans.clip(0, np.diff(text_starts)[row_indices]), axis=0
    )
    boundaries = spans + text_starts[row_indices]
    low, high = np.searchsorted(ATTRIBUTION_RULES[rule](first, last), boundaries)
    is_crossing = _coverage_mask(
        *(np.searchsorted(pos, boundaries.ravel()) for pos in (last, first)),
        len(token_ids),
    )
    sections = pa.StructArray.from_arrays(
        [*spans, high - low], ["start", "end", "n_tokens"]
    )
    return {
        "n_tokens": np.diff(token_offsets),
        "n_crossing": row_sums(is_crossing, token_offsets),
        "n_unassigned": row_sums(
            ~_coverage_mask(low, high, len(token_ids)), token_offsets
        ),
        "sections": to_list_array(sections, span_offsets),
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking indices in any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
