"""Test graph-based embedding deduplication against brute-force pairwise comparison."""

import numpy as np
import pytest

from covercount.llm import embedding_dedup, queries, vector_graph, vector_shards
from covercount.llm.corpus import read_corpus
from covercount.llm.embedding_dedup import IndexSettings, find_near_duplicates
from covercount.llm.vector_shards import partition_into_shards
from covercount.session import ship_package
from covercount.storage.scratch import open_workspace
from tests.llm.support import (
    preserves_colliding_columns,
    reference_connected_components,
    table,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_nearby_vectors(rng, centres, cosines):
    """Generate vectors with exactly the given cosine similarities to their centres."""
    noise = rng.normal(size=centres.shape)
    orthogonal = normalize_vectors(
        noise - centres * (noise * centres).sum(axis=1, keepdims=True)
    )
    return centres * cosines[:, None] + orthogonal * np.sqrt(1 - cosines[:, None] ** 2)


def compare_with_ground_truth(spark, points, labels, **settings):
    """Return the computed link counts and components, their ground truth, and the audited recall."""
    rows = list(zip(range(len(points)), points.tolist(), labels.tolist()))
    result = find_near_duplicates(table(spark, VECTORS_SCHEMA, rows), **settings)
    is_link = (normalize_vectors(points) @ normalize_vectors(points).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(is_link, False)
    true_components = reference_connected_components(
        range(len(points)), np.argwhere(is_link).tolist()
    )
    _, links, components = np.array(
        collect_sorted_tuples(result.rows, "vec_id", "n_links", "component_id")
    ).T
    return (
        links,
        components,
        is_link.sum(axis=1),
        np.array([*true_components.values()]),
        result.recall,
    )


def simulate_missed_links(monkeypatch, condition):
    """Patch the index search to drop the links of nodes that match the condition."""
    original_search = embedding_dedup._search_index
    monkeypatch.setattr(
        embedding_dedup,
        "_search_index",
        lambda *args: original_search(*args).where(f"NOT ({condition})"),
    )


def test_robust_prune_drops_candidate_occluded_by_nearer_neighbour():
    angles = np.radians([0, 10, 20, -15])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = vector_graph.robust_prune(
        points, np.array([0]), np.array([[2, 0, 1, -1, 3, 1]]), 1.2, 3
    )
    assert neighbours.tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoids_finds_nearest_neighbour():
    rng = np.random.default_rng(1)
    points = normalize_vectors(rng.normal(size=(1000, 32)))
    adjacency = vector_graph.build_graph(points, degree=16, beam=24, alpha=1.2)
    entry_points = np.tile(vector_graph.find_medoids(points), (1000, 1))
    query_vectors = generate_nearby_vectors(rng, points, np.full(1000, 0.95))
    neighbours = vector_graph.greedy_search(
        points, adjacency, query_vectors, entry_points, beam=24
    )
    assert (neighbours[:, 0] == np.arange(1000)).mean() > 0.95


def test_links_only_pairs_that_meet_threshold(spark):
    rng = np.random.default_rng(2)
    centres = normalize_vectors(rng.normal(size=(2500, 64)))
    points = np.vstack(
        [
            centres,
            3 * generate_nearby_vectors(rng, centres, rng.uniform(0.91, 0.96, 2500)),
        ]
    )
    labels = np.tile(np.arange(2500) % 10 == 0, 2).astype(int)
    labels[:100] = 2
    links, components, true_links, true_components, recall = compare_with_ground_truth(
        spark, points, labels
    )
    assert (links <= true_links).all() and links.sum() >= 0.95 * true_links.sum() > 2000
    assert (true_components[components] == true_components).all()
    assert (
        (links > 0) == (np.bincount(components)[components] > 1)
    ).all() and recall >= 0.95


def test_finds_components_for_chain_and_cluster_larger_than_shard(spark, as_if_large):
    rng = np.random.default_rng(3)
    centre, base_vector, *background = normalize_vectors(rng.normal(size=(300, 16)))
    cluster = generate_nearby_vectors(
        rng, np.tile(centre, (500, 1)), np.full(500, 0.99)
    )
    scaled = np.outer(2.0 ** np.arange(-100, 100), base_vector)
    angles = np.radians(np.arange(0, 300, 15))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    points = rng.permutation(
        np.vstack([cluster, cluster[:50], scaled, chain, background])
    )
    links, components, true_links, true_components, _ = compare_with_ground_truth(
        spark,
        points,
        np.zeros(len(points), int),
        settings=IndexSettings(shard_size=128),
    )
    assert (links <= true_links).all() and links.sum() >= 0.99 * true_links.sum()
    assert (components == true_components).all()


def test_finds_isolated_pairs_just_above_threshold_alongside_large_cluster(spark):
    rng = np.random.default_rng(5)
    centres = normalize_vectors(rng.normal(size=(4001, 64)))
    cluster = generate_nearby_vectors(
        rng, np.tile(centres[0], (200, 1)), np.full(200, 0.99)
    )
    points = np.vstack(
        [
            cluster,
            centres[1:],
            generate_nearby_vectors(rng, centres[1:], np.full(4000, 0.935)),
        ]
    )
    links, _, true_links, _, _ = compare_with_ground_truth(
        spark, points, np.zeros(len(points), int)
    )
    assert (links <= true_links).all() and (true_links[200:] == 1).all()
    assert links[:200].sum() >= 0.99 * true_links[:200].sum()
    assert links[200:].mean() >= 0.99


def test_large_cluster_does_not_mask_missed_pair_in_recall_audit(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = np.repeat(normalize_vectors(rng.normal(size=(2, 64))), [2, 100], axis=0)
    points = generate_nearby_vectors(rng, centres, np.full(102, 0.99)).tolist()
    rows = [
        (n * embedding_dedup.AUDIT_SAMPLE_INTERVAL, point, 0)
        for n, point in enumerate(points)
    ]
    simulate_missed_links(monkeypatch, f"node < {rows[2][0]}")
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="recall is only 0.000"):
        find_near_duplicates(table(spark, VECTORS_SCHEMA, rows))


def test_recall_audit_covers_every_query_in_large_sample(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = normalize_vectors(rng.normal(size=(4200, 32)))
    points = np.vstack(
        [centres, generate_nearby_vectors(rng, centres, np.full(4200, 0.99))]
    ).tolist()
    rows = [
        (n * embedding_dedup.AUDIT_SAMPLE_INTERVAL, point, 0)
        for n, point in enumerate(points)
    ]
    simulate_missed_links(monkeypatch, f"node < {rows[101][0]}")
    result = find_near_duplicates(table(spark, VECTORS_SCHEMA, rows))
    assert result.recall == pytest.approx(
        np.mean(collect_sorted_tuples(result.rows, "n_links")), abs=1e-12
    )
    assert result.recall < 1


def test_shards_are_bounded_and_overlap_with_one_home_shard_per_node(spark):
    points = np.random.default_rng(4).normal(size=(600, 8)).tolist()
    rows = [(0, node, point) for node, point in enumerate(points)]
    ship_package(spark)
    with open_workspace(spark) as workspace:
        nodes = table(spark, "shard long, node long, vector array<double>", rows)
        members = partition_into_shards(
            workspace, nodes, shard_size=50, overlap=2
        ).toPandas()
    assert (
        members.shard.value_counts().max() <= 50
        and members.node.value_counts().min() >= 2
    )
    assert sorted(members.node[members.is_home]) == list(range(600))


def test_single_split_partitions_near_duplicates_with_same_nearest_centre(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    original = np.tile(normalize_vectors(rng.normal(size=(1, 64))), (600, 1))
    points = generate_nearby_vectors(rng, original, rng.uniform(0.98, 1, 600)).tolist()
    rows = [(0, node, point) for node, point in enumerate(points)]
    monkeypatch.setattr(vector_shards, "MAX_LEVELS", 2)
    ship_package(spark)
    with open_workspace(spark) as workspace:
        nodes = table(spark, "shard long, node long, vector array<double>", rows)
        members = partition_into_shards(
            workspace, nodes, shard_size=100, overlap=2
        ).toPandas()
    assert members.shard.value_counts().max() <= 100
    assert members.groupby("node").shard.nunique().tolist() == [3] * 600


def test_dense_clusters_within_threshold_are_fully_linked(spark):
    rng = np.random.default_rng(9)
    centres = generate_nearby_vectors(
        rng,
        np.tile(normalize_vectors(rng.normal(size=(1, 64))), (4, 1)),
        np.full(4, 0.975),
    )
    dense_clusters = generate_nearby_vectors(
        rng, np.repeat(centres[:2], 200, axis=0), np.full(400, 0.9999)
    )
    scaled = np.kron(2.0 ** np.arange(100)[:, None], centres[2:])
    links, components, true_links, _, _ = compare_with_ground_truth(
        spark, np.vstack([dense_clusters, scaled]), np.zeros(600, int)
    )
    assert links.tolist() == true_links.tolist() == [599] * 600 and not components.any()


def test_links_across_regions_and_waves_are_counted_once(
    spark, monkeypatch, as_if_large
):
    rng = np.random.default_rng(10)
    centres = normalize_vectors(rng.normal(size=(401, 32)))
    cluster = generate_nearby_vectors(
        rng, np.tile(centres[0], (900, 1)), rng.uniform(0.96, 1, 900)
    )
    pairs = np.vstack(
        [centres[1:], generate_nearby_vectors(rng, centres[1:], np.full(400, 0.935))]
    )
    points = rng.permutation(np.vstack([cluster, cluster[:30], pairs]))
    monkeypatch.setattr(embedding_dedup, "WAVE_ROWS", 1)
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    settings = IndexSettings(shard_size=128, region_size=400)
    links, components, true_links, true_components, _ = compare_with_ground_truth(
        spark, points, np.zeros(len(points), int), settings=settings
    )
    assert (links <= true_links).all() and links.sum() >= 0.99 * true_links.sum()
    assert links[true_links == 1].mean() >= 0.99
    assert (components == true_components)[true_links > 1].all()


def test_ground_truth_counts_all_neighbours_across_blocks(spark):
    points = normalize_vectors(np.random.default_rng(11).normal(size=(300, 3)))
    rows = [
        (0, n * embedding_dedup.AUDIT_SAMPLE_INTERVAL, point)
        for n, point in enumerate(points.tolist())
    ]
    ship_package(spark)
    with open_workspace(spark) as workspace:
        nodes = table(spark, "shard long, node long, vector array<double>", rows)
        ground_truth = embedding_dedup._compute_ground_truth(
            workspace, nodes, 0.93, block_size=128
        )
        neighbour_counts = [
            count
            for _, count in collect_sorted_tuples(ground_truth, "node", "true_partners")
        ]
    assert neighbour_counts == ((points @ points.T >= 0.93).sum(axis=1) - 1).tolist()


def test_failed_recall_audit_retries_with_higher_degree_then_raises(spark, monkeypatch):
    degrees = []
    original_build = embedding_dedup._build_index

    def build_index_spy(workspace, nodes, settings):
        degrees.append(settings.degree)
        return original_build(workspace, nodes, settings)

    monkeypatch.setattr(embedding_dedup, "_build_index", build_index_spy)
    vectors = table(spark, VECTORS_SCHEMA, [(0, [1, 0], 1), (1, [1, 0.1], 1)])
    with pytest.raises(RuntimeError, match="recall is only 1.000"):
        find_near_duplicates(vectors, min_recall=1.1)
    assert degrees == [16, 32, 64]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [(1, [3, 4], 1), (2, [3, 4], 1), (2, [3, 4], 1), (-3, [3e300, 4e300], 1)]
    rows += [(4, [3, 4], 2), (5, [3, 4], None), (6, [3, 4], None), (7, [3, 4, 0], 1)]
    vectors = with_colliding_columns(
        table(spark, VECTORS_SCHEMA, [*rows, (None, [3, 4], 1)]), "kept", "shard"
    )
    result = find_near_duplicates(vectors).rows
    assert collect_sorted_tuples(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == [
        (None, 0, None, True),
        *((vec_id, 2, -3, vec_id == -3) for vec_id in (-3, 1, 2, 2)),
        *((vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, 7, *range(10, 22)]),
    ]
    assert preserves_colliding_columns(result.collect())


def test_cosine_threshold_is_inclusive(spark):
    vectors = table(spark, VECTORS_SCHEMA, [(0, [1, 0, 0, 0], 1), (1, [1, 1, 1, 1], 1)])
    result = find_near_duplicates(vectors, threshold=0.5)
    assert (
        collect_sorted_tuples(result.rows, "n_links", "component_id") == [(1, 0)] * 2
        and result.recall == 1
    )


def test_handles_empty_input(spark):
    result = find_near_duplicates(table(spark, VECTORS_SCHEMA, []))
    assert result.rows.collect() == [] and result.recall is None


def test_query_matches_brute_force(spark, sample_dir):
    vectors = read_corpus(spark, sample_dir, "embeddings").orderBy("vec_id").toPandas()
    points = normalize_vectors(np.stack(vectors.embedding).astype(float))
    labels = vectors.label.to_numpy()
    true_links = ((points @ points.T >= 0.93) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    result = queries.near_duplicate_embeddings(spark, sample_dir)
    assert collect_sorted_tuples(result, "vec_id", "n_links") == list(
        zip(vectors.vec_id, true_links)
    )
