"""Tests for token attribution against the offsets reported by the ``tokenizers`` library."""

import random

import pytest

from covercount.llm import queries, token_counts
from covercount.llm.corpus import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    library_tokenizer,
    generate_random_text,
    table,
    with_colliding_columns,
)

TEXT_SPANS_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def brute_force_token_counts(text, spans, rule):
    offsets = library_tokenizer().encode(text or "", add_special_tokens=False).offsets
    anchors = [
        {"first": a, "middle": (a + b) // 2, "last": b - 1}[rule] for a, b in offsets
    ]
    return (
        len(offsets),
        sum(
            any(a < boundary < b for span in spans for boundary in span)
            for a, b in offsets
        ),
        sum(
            not any(start <= anchor < end for start, end in spans) for anchor in anchors
        ),
        [
            (start, end, sum(start <= anchor < end for anchor in anchors))
            for start, end in spans
        ],
    )


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_overlapping_spans_with_gaps_match_brute_force(spark, rule):
    rng, rows = random.Random(1), []
    for text in [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, 20, "abeé예🎂\n") for _ in range(30)),
    ]:
        positions = range(len(text or "") + 1)
        rows.append(
            (text, [tuple(sorted(rng.choices(positions, k=2))) for _ in range(4)])
        )
    actual = token_counts.count_tokens_by_span(
        table(spark, TEXT_SPANS_SCHEMA, rows), "spans", rule
    ).collect()
    assert [row[2:] for row in actual] == [
        brute_force_token_counts(*row, rule) for row in rows
    ]


@pytest.mark.parametrize(
    ("rule", "counts", "unassigned"),
    [("first", [1, 0, 0], 2), ("middle", [1, 0, 1], 1), ("last", [1, 0, 1], 1)],
)
def test_token_starting_in_separator_follows_attribution_rule(
    spark, rule, counts, unassigned
):
    df = table(
        spark, "title string, lead string, body string", [("Hello", None, "world")]
    )
    actual = token_counts.count_tokens_by_field(df, df.columns, " ", rule).first()
    assert [section.n_tokens for section in actual.sections] == counts
    assert (actual.n_tokens, actual.n_crossing, actual.n_unassigned) == (
        3,
        1,
        unassigned,
    )


def test_spans_are_clipped_to_text_bounds(spark):
    rows = [("a b", [(-5, 99), (2, 1), (None, 1), None]), ("c d", None)]
    actual = token_counts.count_tokens_by_span(
        table(spark, TEXT_SPANS_SCHEMA, rows), "spans"
    ).collect()
    assert actual[0].sections == [(0, 3, 2), (2, 2, 0), (0, 1, 1), (0, 0, 0)]
    assert actual[1][2:] == (2, 0, 2, [])


def test_sections_cover_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(random.Random(1), 100_000, "abcdefg\n"),
        "one",
    ]
    docs_df = with_colliding_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens", "sections"
    )
    actual = token_counts.count_tokens_by_section(docs_df).collect()
    for row in actual:
        assert row.n_tokens == len(library_tokenizer().encode(row.text or ""))
        assert row.n_tokens == sum(section.n_tokens for section in row.sections)
        assert "".join(row.text[start:end] for start, end, _ in row.sections) == (
            row.text or ""
        )
    assert len(actual) == len(texts) and preserves_colliding_columns(actual)
    assert token_counts.count_tokens_by_section(documents(spark, [])).collect() == []


def test_sentence_token_counts_match_brute_force(spark, sample_dir):
    counts_df = queries.sentence_token_counts(spark, sample_dir)
    actual = counts_df.join(read_corpus(spark, sample_dir), "doc_id").collect()
    for row in actual:
        assert row.n_tokens == len(library_tokenizer().encode(row.text))
    for row in (row for row in actual if row.n_tokens < 500):
        expected = brute_force_token_counts(
            row.text, [section[:2] for section in row.sections], "middle"
        )
        assert (row.n_tokens, row.n_crossing, 0, row.sections) == expected
