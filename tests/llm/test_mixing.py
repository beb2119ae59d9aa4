"""Test source mixing targets against an iterative reference allocation, and check mix proportions."""

import random
from collections import Counter

import pytest

from covercount.llm import mixing, queries
from covercount.llm.corpus import build_training_mix
from tests.llm.support import preserves_colliding_columns, table, with_colliding_columns
from tests.support import get_final_plan, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_mixing_targets(sizes, weights, budget, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped_sources
        )
        capped_sources = {
            name
            for name in uncapped_sources
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        }
        if not capped_sources:
            return targets | {
                name: budget_per_weight * weights[name] for name in uncapped_sources
            }
        targets |= {name: max_epochs * sizes[name] for name in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def assert_meets_targets(report):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
        assert row.taken in (0, row.size, 2 * row.size)
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted_sources)}
    targets = reference_mixing_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert {row.source: row.source_size for row in report} == dict(sizes)
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name]
        for name in sizes
    )
    assert (
        0 <= 1.5 * sizes.total() - sampled_sizes.total() < max(max_doc_sizes.values())
    )


def skewed_documents(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "", "é", "￿", "🎂", None], [20, *range(1, 8)], k=3000
    )
    rows = [
        (doc_id, source, "w " * rng.randrange(40))
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, DOCUMENTS_SCHEMA, [*rows, (-1, "silent", None)])


def test_query_meets_mixing_targets(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir)
    assert_meets_targets(report.collect())
    assert "Python" not in get_final_plan(report)


def test_skewed_mix_meets_targets_regardless_of_partitioning(spark, request):
    baseline = (
        build_training_mix(skewed_documents(spark)).report().orderBy("doc_id").collect()
    )
    request.getfixturevalue("as_if_large")
    repartitioned = (
        build_training_mix(skewed_documents(spark).repartition(7))
        .report()
        .orderBy("doc_id")
        .collect()
    )
    assert baseline == repartitioned
    assert_meets_targets(baseline)


def test_every_prefix_has_target_proportions_and_epochs_are_sequential(
    spark, as_if_large
):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "abc"[n % 3], "w " * (1 + n % 7)) for n in range(1800)],
    )
    weight = mixing.weights_by_name({"a": 3, "b": 1})
    rows = (
        mixing.mix_sources(docs, weight, budget_share=0.6, max_epochs=2)
        .rows("place")
        .collect()
    )
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    cumulative_sizes = Counter()
    for row in rows:
        cumulative_sizes[row.source] += len(row.text) // 2
        assert (
            abs(cumulative_sizes["a"] / 3 - cumulative_sizes["b"]) <= 7
            and not cumulative_sizes["c"]
        )
    ordered_ids = [row.doc_id for row in rows if row.source == "a"]
    assert (
        len(ordered_ids) > len(set(ordered_ids[:600])) == 600
        and ordered_ids[:50] != ordered_ids[600:650]
    )


def test_handles_edge_case_rows_ties_and_long_text(spark):
    rows = [
        (1, "b", "x y"),
        (1, "b", "x y"),
        (None, "a", "x y z"),
        (3, "a", ""),
        (4, "b", None),
    ]
    rows.append((5, None, "w " * 500_000))
    docs = with_colliding_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "target", "position"
    )
    mix = mixing.mix_sources(docs, mixing.round_robin_weights(1), budget_share=9)
    assert collect_sorted_tuples(
        mix.report(), "doc_id", "size", "taken", "first_position"
    ) == [
        (None, 2, 2, 1),
        (1, 2, 2, 2),
        (3, 0, 0, None),
        (4, 0, 0, None),
        (5, 500_000, 500_000, 3),
    ]
    mixed_docs = mix.rows()
    assert mixed_docs.columns == docs.columns and preserves_colliding_columns(
        mixed_docs.collect()
    )
    assert [row.doc_id for row in mixed_docs.collect()] == [None, 1, 5]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    mix = build_training_mix(table(spark, DOCUMENTS_SCHEMA, rows))
    report = collect_sorted_tuples(
        mix.report(), "size", "source_size", "target", "taken"
    )
    assert report == [(0, 0, 0, 0)] * len(rows)
    assert mix.rows().collect() == []
