"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covercount.llm import components, jaccard, queries
from covercount.llm.divide_skip import InvertedIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    reference_connected_components,
    table,
    with_colliding_columns,
    words,
)
from tests.support import collect_sorted_tuples


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_links(shingle_sets, threshold):
    min_similarity = Fraction(str(threshold))
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x & y and len(x & y) >= min_similarity * len(x | y)
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(3))
    return edited


def generate_near_duplicate_corpus(seed):
    """Generate clusters of repeatedly edited texts with a shared passage and similarities spanning any threshold."""
    rng = random.Random(seed)
    shared_passage, texts = words(rng, 70), []
    for length in (3, 8, 20, 60, 150, 400):
        cluster = [words(rng, length), shared_passage + words(rng, length // 10)]
        for _ in range(40):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randrange(3 + length // 50)
                )
            )
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts)) + EDGE_CASE_TEXTS


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12)), max_size=25),
    st.dictionaries(st.integers(0, 14), st.integers(1, 6)),
    st.integers(1, 30),
)
def test_divide_skip_returns_exactly_the_documents_meeting_min_overlap(
    term_sets, query, min_overlap
):
    index = InvertedIndex()
    for doc_id, terms in enumerate(term_sets):
        index.add(doc_id, terms)
    overlaps = [sum(query.get(term, 0) for term in terms) for terms in term_sets]
    expected = [
        (doc_id, overlap)
        for doc_id, overlap in enumerate(overlaps)
        if overlap >= min_overlap
    ]
    assert list(index.search(query.items(), min_overlap, lambda _: True)) == expected


@pytest.mark.parametrize(
    ("threshold", "width", "cell_size"), [(0.8, 5, 64), (0.8, 5, 3), (0.6, 2, 5)]
)
def test_components_match_brute_force(spark, threshold, width, cell_size):
    texts = generate_near_duplicate_corpus(cell_size)
    shingle_sets = [shingles(text, width) for text in texts]
    true_components = reference_connected_components(
        range(len(shingle_sets)), brute_force_links(shingle_sets, threshold)
    )
    result = jaccard.find_jaccard_components(
        documents(spark, texts), threshold, width, cell_size
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in true_components.items()
    ]
    assert (
        collect_sorted_tuples(result, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_pairs_include_all_links_between_distinct_shingle_sets(spark):
    texts = generate_near_duplicate_corpus(1)
    shingle_sets = [shingles(text) for text in texts]
    original_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs, members = jaccard.find_jaccard_pairs(documents(spark, texts), cell_size=10)
    assert collect_sorted_tuples(members, "doc_id", "original_id") == list(
        enumerate(original_ids)
    )
    assert collect_sorted_tuples(pairs) == [
        link
        for link in brute_force_links(shingle_sets, 0.8)
        if {*link[:2]} <= {*original_ids}
    ]


@pytest.mark.parametrize("shape", ["clique", "star", "template"])
def test_search_cost_is_linear_for_large_cluster(
    spark, monkeypatch, as_if_large, shape
):
    rng = random.Random(4)
    searched_row_counts = []
    original_search = jaccard._DistributedSimilarityJoin.search
    original = words(rng, 200)
    if shape == "clique":
        variants = [apply_random_edits(rng, original, 1) for _ in range(1500)]
    else:
        # Variants are similar to the original but not to each other; only "star" includes the original.
        variants = [original + words(rng, 40) for _ in range(1500)]
        variants += [original] * (shape == "star")

    def search_spy(join, cells, skip_connected):
        searched_row_counts.append(cells.count())
        return original_search(join, cells, skip_connected)

    monkeypatch.setattr(jaccard._DistributedSimilarityJoin, "search", search_spy)
    result = jaccard.find_jaccard_components(
        documents(spark, [" ".join(variant) for variant in variants])
    )
    expected = [(doc_id * (shape == "template"),) for doc_id in range(len(variants))]
    assert collect_sorted_tuples(result, "component_id") == expected and sum(
        searched_row_counts
    ) < 8 * len(variants)


def test_handles_threshold_ties_long_texts_and_edge_case_ids(spark):
    rng = random.Random(2)
    tokens = words(rng, 14)
    long_text = generate_random_text(rng, 200_000)
    at_threshold = " ".join(tokens[:12])
    below_threshold = " ".join(tokens[3:])
    texts = [
        " ".join(tokens),
        at_threshold,
        below_threshold,
        long_text,
        f"{long_text} more",
        long_text,
        long_text,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [-5, 2, 3, 7, 2**62, 7, None]), "component_id"
    )
    assert collect_sorted_tuples(
        jaccard.find_jaccard_components(docs), "doc_id", "n_shingles", "component_id"
    ) == [
        (None, 199_996, None),
        (-5, 10, -5),
        (2, 8, -5),
        (3, 7, 3),
        (7, 199_996, 7),
        (7, 199_996, 7),
        (2**62, 199_997, 7),
    ]
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_colliding_columns(
        deduplicated.drop("text").collect()
    )
    assert collect_sorted_tuples(deduplicated, "doc_id") == [(None,), (-5,), (3,), (7,)]


def test_handles_empty_input(spark):
    assert jaccard.find_jaccard_components(documents(spark, [])).collect() == []


@pytest.mark.parametrize("edges_in_a_task", [20, 10**6])
def test_long_chain_forms_single_component(spark, monkeypatch, edges_in_a_task):
    monkeypatch.setattr(components, "MAX_EDGES_IN_A_TASK", edges_in_a_task)
    chain = random.Random(1).sample(range(200), 200)
    links = table(spark, "a long, b long", [*zip(chain, chain[1:]), (500, 501)])
    expected = [*((node, 0) for node in range(200)), (500, 500), (501, 500)]
    assert (
        collect_sorted_tuples(components.find_connected_components(links)) == expected
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_component_labels_match_reference(links):
    labels = components.compute_component_labels(
        *np.array(links, int).reshape(-1, 2).T, 20
    )
    assert dict(enumerate(labels)) == reference_connected_components(range(20), links)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_corpus_sql(result, "near_duplicate_documents", sample_dir)
