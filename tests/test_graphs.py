"""Tests for graph operators against brute force, on worst-case inputs for naive algorithms."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from covercount.analytics.queries import venue_flow_rank
from covercount.operators import overlap
from covercount.operators import pagerank as ranks
from covercount.operators.chains import find_roots
from covercount.operators.components import connected_components
from covercount.operators.pagerank import pagerank
from covercount.storage.scratch import materialize
from tests.support import get_final_plan, run_sql, collect_sorted_tuples


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


def exact_pagerank(weights: np.ndarray) -> np.ndarray:
    n = len(weights)
    adjusted_weights = np.where(weights.any(1, keepdims=True), weights, 1)
    transition_matrix = adjusted_weights / adjusted_weights.sum(1, keepdims=True)
    return np.linalg.solve(np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n))


def test_connected_components_on_path_star_and_ring(spark):
    path = [(node, node + 1) for node in range(-100, 100)]
    star = [(2**62, node) for node in range(1000, 1500)] * 2
    ring = [(5000, 5001), (5002, 5001), (5002, 5000), (5000, 5000), (7000, 7000)]
    expected = [(node, -100, 201) for node in range(-100, 101)]
    expected += [(node, 1000, 501) for node in (*range(1000, 1500), 2**62)]
    expected += [(node, 5000, 3) for node in range(5000, 5003)]
    edges_df = table(spark, path + star + ring, "a", "b")
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(expected)


def test_find_roots_on_long_chain_fan_out_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 130)]
    fan_out = [(node, 64) for node in range(200, 300)]
    cycles = [(500, 500), (600, 601), (601, 602), (602, 600), (603, 600), (604, 603)]
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 65) for node, _ in fan_out
    ]
    expected += [(node, None, None) for node, _ in cycles]
    assert (
        collect_sorted_tuples(
            find_roots(table(spark, chain + fan_out + cycles, "node", "parent"))
        )
        == expected
    )


def test_pagerank_with_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 4), (4, 3, 1)]
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    nodes_df = spark.range(6).toDF("node")
    result_df = pagerank(nodes_df, table(spark, edges, "source", "target", "weight"))
    expected = np.column_stack(
        [range(6), weights.sum(0), weights.sum(1), exact_pagerank(weights)]
    )
    np.testing.assert_allclose(collect_sorted_tuples(result_df), expected, rtol=1e-3)


def test_pagerank_splits_hub_and_iterates_without_shuffling_edges(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(ranks, "EDGES_PER_PART", 10)
    hub_edges = [(0, node, 1) for node in range(1, 61)]
    nodes_df = spark.range(61).toDF("node")
    edges_df = table(spark, hub_edges, "source", "target", "weight")
    scores_df = materialize(
        ranks._with_weights(nodes_df, edges_df).selectExpr("*", "1D AS score")
    )
    with ranks._cache_normalized_edges(edges_df, scores_df, 60) as normalized_edges_df:
        assert normalized_edges_df.select("part").distinct().count() == 6
        next_scores_df = ranks._propagate_scores(
            scores_df, normalized_edges_df, 0.15, 0.85
        )
        edge_side_plan = (
            get_final_plan(next_scores_df)
            .split("Join")[1]
            .split("InMemoryTableScan")[0]
        )
        assert "Exchange" not in edge_side_plan
        assert [row.score for row in next_scores_df.where("node > 0").collect()] == [
            0.15 + 0.85 / 60
        ] * 60
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(nodes_df, edges_df, max_steps=1)


def test_venue_flow_rank_matches_exact_solution(spark, any_dir):
    transitions_sql = """
        SELECT lag(venue_id) OVER (PARTITION BY user_id ORDER BY reservation_date, reservation_id),
            venue_id
        FROM reservations
        WHERE status = 'SUCCESS' AND user_id + venue_id IS NOT NULL AND reservation_date IS NOT NULL
    """
    sources, targets = run_sql(transitions_sql, any_dir).to_pydict().values()
    venues = sorted(set(targets))
    weights = np.zeros((len(venues), len(venues)), int)
    for source, target in zip(sources, targets):
        if source not in (None, target):
            weights[venues.index(source), venues.index(target)] += 1

    actual = collect_sorted_tuples(venue_flow_rank(spark, any_dir))
    assert [row[:3] for row in actual] == list(
        zip(venues, weights.sum(0), weights.sum(1))
    )
    if venues:
        np.testing.assert_allclose(
            [row[3] for row in actual], exact_pagerank(weights), rtol=1e-3
        )
        assert sum(row[3] for row in actual) == pytest.approx(1)


@pytest.mark.parametrize("minimum", [2, 3, 4])
def test_overlapping_sets_match_brute_force(spark, monkeypatch, minimum):
    monkeypatch.setattr(overlap, "BLOCK_SIZE", 4)
    rng = random.Random(minimum)
    sets = [
        {member for member in range(40) if rng.random() < 1.5 / (member + 1.5)}
        for _ in range(60)
    ]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    overlap_counts = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(60), 2)
    ]
    result_df = overlap.find_overlapping_sets(
        table(spark, rows, "set_id", "member"), minimum
    )
    assert (
        collect_sorted_tuples(result_df)
        == [pair for pair in overlap_counts if pair[2] >= minimum]
        != []
    )


def test_prefix_filter_drops_members_common_to_all_sets(spark):
    rows = [
        (set_id, member) for set_id in range(200) for member in (-1, -2, set_id // 2)
    ]
    memberships_df = table(spark, rows, "set_id", "member")
    assert overlap.apply_prefix_filter(memberships_df, 3).where("member < 0").isEmpty()
    result_df = overlap.find_overlapping_sets(memberships_df, 3)
    assert collect_sorted_tuples(result_df) == [
        (set_id, set_id + 1, 3) for set_id in range(0, 200, 2)
    ]
