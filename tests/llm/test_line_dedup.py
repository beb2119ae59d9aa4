"""Test patience diff alignment and line-level deduplication."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from covercount.llm import queries
from covercount.llm.corpus import read_corpus
from covercount.llm.line_dedup import dedup_lines
from covercount.llm.patience import align, align_with_moves
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples


def generate_long_lines(count, seed=0):
    rng = random.Random(seed)
    return [generate_random_text(rng, 12) for _ in range(count)]


def run_line_dedup(spark, texts, **settings):
    result = dedup_lines(
        documents(spark, ["\n".join(lines) for lines in texts]), **settings
    )
    return [
        text.split("\n") if text else []
        for _, text in collect_sorted_tuples(result, "doc_id", "text")
    ]


@given(st.text("abcdefg", max_size=14), st.text("abcdefg", max_size=14))
def test_alignment_matches_equal_items_in_increasing_order(left, right):
    pairs = sorted(align(left, right).items())
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(previous[1] < current[1] for previous, current in zip(pairs, pairs[1:]))
    common = [item for item in left if item in right]
    assert [right[position] for position in align_with_moves(common, right)] == common


def test_alignment_anchors_on_unique_items_before_frequent_items():
    assert align("}}}Ax", "yA}}}") == {3: 1}
    assert align("xA}B}Cx", "yA}B}Cy") == {
        position: position for position in range(1, 6)
    }
    assert align_with_moves("DEABCDE", "ABCDE") == [3, 4, 0, 1, 2, 3, 4]


def test_removes_short_lines_only_in_blocks_meeting_min_length(spark):
    a, b, c, d = generate_long_lines(4)
    menu = ["Home page", "Our opening hours", "Book a table", "Contact"]
    first_doc = [a, "Yes.", b, "No.", c, *menu]
    doc_with_whitespace = ["No.", d, f" {a}\r", "", "Yes.", b, "", "End."]
    later_docs = [doc_with_whitespace, [*menu, "Own"], menu[::-1], [c, a, c]]
    assert run_line_dedup(spark, [first_doc, *later_docs]) == [
        first_doc,
        ["No.", d, "End."],
        ["Own"],
        menu[::-1],
        [],
    ]


def test_compares_with_every_earlier_document_sharing_a_rare_line(spark):
    block = ["twenty-five characters: 1", "twenty-five characters: 2"]
    assert run_line_dedup(spark, [block[:1], block[1:], block, block]) == [
        block[:1],
        block[1:],
        block,
        [],
    ]


def test_removes_block_of_common_lines_regardless_of_where_each_first_occurs(spark):
    menu = ["Home page", "Our opening hours", "Book a table", "Contact", "Jobs"]
    single_line_docs = [[line] for line in menu]
    first_menu_doc = [menu[0], "Own", *menu]
    assert run_line_dedup(spark, [*single_line_docs, first_menu_doc, *[menu] * 30]) == [
        *single_line_docs,
        first_menu_doc,
        *[[]] * 30,
    ]


@pytest.mark.parametrize("rare_holders", [0, 8])
def test_removed_lines_match_brute_force_block_comparison(spark, rare_holders):
    rng = random.Random(5)
    line_pool = [letter * size for size, letter in enumerate("abcdefghi", 8)]
    texts = [rng.sample(line_pool, rng.randint(1, 9)) for _ in range(600)]
    seen, expected = set(), []
    for lines in texts:
        spans = combinations(range(len(lines) + 1), 2)
        blocks = {tuple(lines[a:b]) for a, b in spans if len("".join(lines[a:b])) >= 40}
        expected.append(
            [line for line in lines if not any(line in b for b in blocks & seen)]
        )
        seen |= blocks
    assert run_line_dedup(spark, texts, rare_holders=rare_holders) == expected != texts


def test_deduplicates_many_short_lines(spark):
    lines = [*map(str, range(10_000)), *["same"] * 5000]
    assert run_line_dedup(spark, [lines, ["Own", *lines]]) == [lines, ["Own"]]


def test_fully_removes_repeated_line_run_longer_than_original(spark):
    texts = [
        ["same"] * 12,
        *([f"Own {count}", *["same"] * count] for count in range(10, 40)),
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *(lines[:1] for lines in texts[1:]),
    ]


def test_blocks_span_adjacent_pages_but_not_skipped_pages(spark):
    lines = [f"line {line_number:03}" for line_number in range(200)]
    contiguous = lines[29:35]
    non_contiguous = [*lines[29:32], *lines[96:99]]
    assert run_line_dedup(spark, [lines, contiguous, non_contiguous]) == [
        lines,
        [],
        non_contiguous,
    ]


def test_keeps_only_first_occurrence_of_line_shared_by_all_documents(
    spark, as_if_large
):
    shared_line, *unique_lines = generate_long_lines(2001)
    result = run_line_dedup(spark, [[line, shared_line] for line in unique_lines])
    assert result == [
        [unique_lines[0], shared_line],
        *([line] for line in unique_lines[1:]),
    ]


def test_removes_isolated_short_line_with_high_document_frequency(spark, tmp_path):
    footer = "All rights reserved."
    bodies = [f"Own {n}\nYes." if n < 8 else f"Own {n}" for n in range(9)]
    reply_texts = ["\n".join(f"No.\nReply {n}" for n in range(9)), "No."]
    texts = [*(f"{footer}\n\n{text}\n {footer}" for text in bodies), *reply_texts]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.deduplicated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [texts[0], *bodies[1:], *reply_texts]
    assert rows[1].removed_blocks == [(0, 1, 0), (4, 4, 0)]


def test_removes_long_duplicate_lines_and_keeps_first_occurrences_in_sample(
    spark, sample_dir
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.deduplicated_lines(spark, sample_dir).collect()
    }
    texts = dict(
        collect_sorted_tuples(read_corpus(spark, sample_dir), "doc_id", "text")
    )
    seen = {""}
    for doc_id, text in texts.items():
        lines, removed = text.split("\n"), set()
        for first, last, source_id in rows_by_id[doc_id].removed_blocks:
            removed.update(range(first, last + 1))
            assert source_id < doc_id and lines[first].strip() in texts[source_id]
        for line_number, line in enumerate(map(str.strip, lines)):
            assert (
                (line in seen and len(line) >= 40)
                <= (line_number in removed)
                <= (line in seen)
            )
        retained_lines = [
            line for line_number, line in enumerate(lines) if line_number not in removed
        ]
        assert rows_by_id[doc_id][1:4] == (
            "\n".join(retained_lines),
            len(lines),
            len(removed),
        )
        seen.update(map(str.strip, lines))
    assert sum(row.n_lines_removed for row in rows_by_id.values()) > 500


def test_handles_edge_case_rows_and_long_text(spark):
    line, *other_lines = generate_long_lines(20_001)
    long_text = "\n".join(other_lines)
    reordered = "\n".join(["Own", *other_lines[::-1], *other_lines[:1] * 5000])
    texts = [line, line, line, line, long_text, reordered, *EDGE_CASE_TEXTS]
    ids = [None, 1, 2, 2, 3, 4, *range(5, 5 + len(EDGE_CASE_TEXTS))]
    result = dedup_lines(
        with_colliding_columns(documents(spark, texts, ids), "n_lines")
    ).orderBy("doc_id")
    rows = result.collect()
    assert [row.text for row in rows] == [
        line,
        line,
        "",
        "",
        long_text,
        "Own",
        *EDGE_CASE_TEXTS,
    ]
    assert [row.n_lines for row in rows[4:8]] == [20_000, 25_001, 0, 1]
    assert preserves_colliding_columns(rows)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert collect_sorted_tuples(dedup_lines(documents(spark, texts))) == [
        (0, None, 0, 0, [])
    ] * len(texts)
