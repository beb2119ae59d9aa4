"""Near-duplicate embedding detection by range search in a sharded proximity graph.

1. Identical vectors are deduplicated into one *node*. Each label's nodes are partitioned into
   overlapping *regions* that fit in one task, and each task splits its region into overlapping
   shards.
2. A node's nearest neighbors from all its shards are merged into the region's robust-pruned graph.
3. Every node searches its home region from the medoids, then runs range expansion from itself and
   its results in all its regions. If a match has another home region, the search continues there.
4. Matches are verified in double precision, and recall is audited against brute force.

Each pair is counted only once, when its smaller node searches the home region of the larger.
Tasks return counts and a spanning forest, so pairs are never materialized, even for huge clusters.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    first,
    forall,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from covercount.functions.basics import known, sums
from covercount.llm import vector_graph
from covercount.llm.arrays import to_list_array, offsets_to_row_indices
from covercount.llm.columns import join_lookup, unused_column_name
from covercount.llm.components import (
    find_connected_components,
    compute_component_labels,
)
from covercount.llm.vector_graph import TILE_SIZE, iter_batches
from covercount.llm.vector_shards import (
    partition_into_shards,
    salted_cogroup,
    build_local_shards,
    to_unit_vectors,
)
from covercount.operators.joins import skew_safe_join, union_by_name
from covercount.session import ship_package
from covercount.storage.scratch import (
    Workspace,
    dropping_shuffle_files,
    materialize,
    open_workspace,
)

# Expand the range this far below the threshold to find matches reachable only via a near miss.
RANGE_SLACK = 0.03
AUDIT_SAMPLE_INTERVAL = 50
MAX_ATTEMPTS = 3
# Regions of high-dimensional vectors are shrunk to at most this many values (64 MB as doubles).
MAX_REGION_VALUES = 1 << 23
# Regions are searched in sequential waves so shuffle files can be freed in between. A wave shuffles
# about as many vectors as there are nodes, or this many, whichever is greater.
WAVE_ROWS = 1_000_000

_LOG = logging.getLogger(__name__)
_SEARCH_RESULT_SCHEMA = (
    "node long, leader long, partners long, links long,"
    " onward array<struct<shard: long, entry: long>>"
)


@dataclass(frozen=True)
class IndexSettings:
    """Sharding and proximity graph parameters.

    ``shard_size`` is the maximum number of nodes per shard, and ``overlap`` is the number of shards
    a node is assigned to at each split. ``region_size`` is the maximum number of nodes whose shards
    one task merges into a graph.
    """

    shard_size: int = 1024
    overlap: int = 2
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    region_size: int = 32768

    def __post_init__(self) -> None:
        if (
            self.shard_size < 64
            or min(self.overlap, self.degree, self.beam, self.alpha) < 1
        ):
            raise ValueError(
                "shard_size must be at least 64, and the other settings at least 1"
            )
        if self.region_size < 64:
            raise ValueError("region_size must be at least 64")

    def widened(self) -> IndexSettings:
        """Return settings that improve recall at a higher cost."""
        return replace(
            self, overlap=self.overlap + 1, degree=self.degree * 2, beam=self.beam * 2
        )


class NearDuplicates(NamedTuple):
    """The annotated ``rows`` and the lowest audited ``recall`` (None if the audit had no links)."""

    rows: DataFrame
    recall: float | None


class _Index(NamedTuple):
    """The ``nodes`` with their regions (``shards``, ``home``), plus node and membership counts."""

    nodes: DataFrame
    node_count: int
    member_count: int


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    settings: IndexSettings = IndexSettings(),
    min_recall: float = 0.95,
) -> NearDuplicates:
    """Link ``embedding`` vectors with the same ``label`` and cosine similarity >= ``threshold``.

    Adds ``n_links``, ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``.
    There are no false positives. The recall audit compares every node whose id is divisible by
    ``AUDIT_SAMPLE_INTERVAL`` with all nodes. Recall is measured separately for nodes with few and
    many neighbors: if any bucket falls below ``min_recall``, the index is rebuilt with wider
    settings. A ``RuntimeError`` is raised after ``MAX_ATTEMPTS`` failed attempts.

    A row has no links if its label is null or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different dimensions never link; identical vectors always do. Rows
    with the same id are treated as one vector and get the same result. A row with a null id has no
    links, has a null component and is kept. Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    ship_package(vectors.sparkSession)
    vec_id = col("vec_id").cast("long")
    with open_workspace(vectors.sparkSession) as work, dropping_shuffle_files(
        vectors.sparkSession
    ):
        valid_df = _filter_valid_vectors(vectors.withColumn("vec_id", vec_id))
        deduped_df = work.store(_deduplicate_by_id(valid_df))
        nodes, (max_dim,) = work.store_measured(
            _build_nodes(deduped_df, valid_df), F.max(size("vector"))
        )
        max_region_size = max(MAX_REGION_VALUES // (max_dim or 1), settings.shard_size)
        settings = replace(
            settings, region_size=min(settings.region_size, max_region_size)
        )
        ground_truth = _compute_ground_truth(
            work, nodes, threshold, settings.region_size
        )
        for _ in range(MAX_ATTEMPTS):
            index = _build_index(work, nodes.drop("content"), settings)
            search_results = _search_index(work, index, threshold, settings)
            recall = _compute_min_recall(ground_truth, search_results)
            _LOG.info("audited recall %s with %s", recall, settings)
            if recall is None or recall >= min_recall:
                break
            settings = settings.widened()
        else:
            raise RuntimeError(
                f"recall is only {recall:.3f} after {MAX_ATTEMPTS} attempts"
            )
        results = materialize(_build_vector_results(deduped_df, nodes, search_results))

    temp_name = unused_column_name(vectors)
    component_id = coalesce(col(temp_name)["component_id"], vec_id)
    annotated_df = join_lookup(
        vectors, vec_id, results.toDF("vec_id", temp_name)
    ).withColumns(
        {
            "n_links": coalesce(col(temp_name)["n_links"], lit(0)),
            "component_id": component_id,
            "kept": vec_id.eqNullSafe(component_id),
        }
    )
    return NearDuplicates(annotated_df.drop(temp_name), recall)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows eligible for linking, with a 128-bit embedding hash as ``content``."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.where(known("vec_id", "label") & is_finite & is_nonzero).select(
        "vec_id",
        xxhash64("label", size("embedding")).alias("shard"),
        struct(*(xxhash64(lit(seed), "embedding") for seed in (1, 2))).alias("content"),
        col("embedding").alias("vector"),
    )


def _deduplicate_by_id(valid_df: DataFrame) -> DataFrame:
    min_row = F.min(struct("shard", "content")).alias("row")
    return valid_df.groupBy("vec_id").agg(min_row).select("vec_id", "row.*")


def _build_nodes(deduped_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return each label's distinct vectors with their min id (``node``) and count (``copies``)."""
    keys = ["shard", "content"]
    counts = deduped_df.groupBy(*keys).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    return (
        valid_df.groupBy(*keys).agg(first("vector").alias("vector")).join(counts, keys)
    )


def _build_index(work: Workspace, nodes: DataFrame, settings: IndexSettings) -> _Index:
    """Assign nodes to regions. Each region's graph is built by the task that searches it."""
    with open_workspace(nodes.sparkSession) as scratch:
        assignments = (
            partition_into_shards(
                scratch, nodes, settings.region_size, settings.overlap
            )
            .groupBy("node")
            .agg(
                collect_list("shard").alias("shards"),
                F.max(when(col("is_home"), col("shard"))).alias("home"),
            )
        )
        assigned_nodes = nodes.drop("shard").join(assignments, "node")
        assigned_nodes, counts = work.store_measured(
            assigned_nodes, F.count("*"), F.sum(size("shards"))
        )
    return _Index(assigned_nodes, *(count or 0 for count in counts))


def _search_index(
    work: Workspace, index: _Index, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Search each node's own regions, then any other home regions of its matches.

    The second search needs only the nodes with a match, so the index is freed before it runs.
    """

    def search(visitors: pa.Table, region: pa.Table) -> pa.Table:
        return _search_region(
            visitors.sort_by("node"), region.sort_by("node"), threshold, settings
        )

    def search_own_region(region: pa.Table) -> pa.Table:
        return search(region.append_column("entry", region["node"]), region)

    def build_wave_filters(row_count: int) -> list[Column]:
        wave_count = max(1, -(-row_count // max(index.node_count, WAVE_ROWS)))
        return [pmod("shard", lit(wave_count)) == wave for wave in range(wave_count)]

    members = index.nodes.withColumn("shard", explode("shards")).drop("shards")
    results = [
        work.store(
            members.where(in_wave)
            .groupBy("shard")
            .applyInArrow(search_own_region, _SEARCH_RESULT_SCHEMA)
        )
        for in_wave in build_wave_filters(index.member_count)
    ]
    with open_workspace(members.sparkSession) as scratch:
        local_results = union_by_name(*results)
        grouped_routes = local_results.select("node", inline("onward")).groupBy(
            "node", "shard"
        )
        routes, route_count = scratch.store_counted(
            grouped_routes.agg(F.min("entry").alias("entry")).join(
                members, ["node", "shard"], "left_anti"
            )
        )
        if not route_count:
            work.free(index.nodes)
            return local_results
        matched_nodes = scratch.store(
            index.nodes.drop("shards").join(local_results, "node", "left_semi")
        )
        work.free(index.nodes)
        home_nodes = matched_nodes.withColumn("shard", col("home"))
        sizes = scratch.store(routes.groupBy("shard").agg(F.count("*").alias("size")))
        for in_wave in build_wave_filters(route_count):
            queries = routes.where(in_wave).join(matched_nodes, "node")
            cogrouped = salted_cogroup(
                queries, home_nodes.where(in_wave), sizes, settings.region_size
            )
            results.append(
                work.store(cogrouped.applyInArrow(search, _SEARCH_RESULT_SCHEMA))
            )
    return union_by_name(*results)


def _search_region(
    visitors: pa.Table, region: pa.Table, threshold: float, settings: IndexSettings
) -> pa.Table:
    """Search a region with the query nodes in ``visitors`` and return one row per matched node.

    ``leader`` is the node's component label and ``onward`` lists the regions to search next.
    ``partners`` counts neighboring nodes, and ``links`` counts the vectors that they represent.
    """
    query_ids = visitors["node"].to_numpy()
    ids = region["node"].to_numpy()
    nodes, indices = np.unique(np.concatenate([query_ids, ids]), return_inverse=True)
    query_indices, member_indices = np.split(indices.astype(np.int32), [len(query_ids)])
    copies, neighbor_counts, link_counts = np.zeros((3, len(nodes)), np.int64)
    copies[indices] = np.concatenate(
        [visitors["copies"].to_numpy(), region["copies"].to_numpy()]
    )
    home_regions = region["home"].to_numpy()
    is_home = home_regions == region["shard"].to_numpy()
    leader = np.arange(len(nodes), dtype=np.int32)
    has_match = np.zeros(len(nodes), bool)
    routes = [np.zeros((0, 3), np.int64)]

    for query_rows, member_rows, is_match in _range_search(
        visitors, region, threshold, settings
    ):
        a = query_indices[query_rows]
        b = member_indices[member_rows]
        is_local = is_home[member_rows]
        is_match &= a != b[:, None]
        has_match[a[is_match.any(axis=0)]] = has_match[b[is_match.any(axis=1)]] = True
        remote_rows = member_rows[~is_local]
        routes.extend(
            _route_to_next_regions(
                a, home_regions[remote_rows], ids[remote_rows], is_match[~is_local]
            )
        )
        b = b[is_local]
        is_counted = is_match[is_local] & (a < b[:, None])
        for sources, targets, is_link in ((a, b, is_counted), (b, a, is_counted.T)):
            counts = is_link.sum(axis=0, dtype=np.int32)
            has_copies = copies[targets] > 1
            neighbor_counts[sources] += counts
            link_counts[sources] += (
                counts + (copies[targets[has_copies]] - 1) @ is_link[has_copies]
            )
        leader = _merge_components(leader, a, b, is_counted)

    matched = np.flatnonzero(has_match)
    routes = np.vstack(routes)
    route_sources, *fields = routes[routes[:, 0].argsort()].T
    offsets = np.searchsorted(route_sources, np.append(matched, len(nodes)))
    return pa.table(
        {
            "node": nodes[matched],
            "leader": nodes[leader[matched]],
            "partners": neighbor_counts[matched],
            "links": link_counts[matched],
            "onward": to_list_array(
                pa.StructArray.from_arrays(fields, ["shard", "entry"]), offsets
            ),
        }
    )


def _range_search(
    visitors: pa.Table, region: pa.Table, threshold: float, settings: IndexSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query rows, the member rows they reach, and a member-by-query match mask.

    Once a member matches an entire batch, redundant members are pruned: local members that count
    their own pairs, and remote members whose home region the batch has already discovered.
    """
    points = to_unit_vectors(region["vector"])
    queries = to_unit_vectors(visitors["vector"])
    points_f32 = points.astype(np.float32)
    min_similarity = threshold - RANGE_SLACK
    beam = settings.beam
    shards = build_local_shards(points_f32, settings.shard_size, settings.overlap)
    adjacency = vector_graph.build_graph(
        points_f32, settings.degree, beam, settings.alpha, shards
    )
    edges = vector_graph.build_range_edges(
        points_f32, adjacency, shards, min_similarity
    )

    ids, home_regions, current_region = (
        region[name].to_numpy() for name in ("node", "home", "shard")
    )
    query_ids = visitors["node"].to_numpy()
    is_remote = home_regions != current_region
    home_indices = np.unique(home_regions, return_inverse=True)[1]
    entry_points = np.searchsorted(ids, visitors["entry"].to_numpy())
    is_external = ids[entry_points] != query_ids
    from_medoids = is_external | ~is_remote[entry_points]
    starts = np.full((len(queries), 1 + beam), -1)
    starts[:, 0] = np.where(
        is_external | (np.diff(edges.offsets)[entry_points] > 0), entry_points, -1
    )
    starts[from_medoids, 1:] = _find_points_in_range(
        points_f32,
        adjacency,
        queries[from_medoids],
        entry_points[from_medoids],
        beam,
        min_similarity,
    )

    # Batch queries by their entry point's connected component, as they will reach the same points.
    components = compute_component_labels(
        offsets_to_row_indices(edges.offsets), edges.targets, len(points)
    )
    active = np.flatnonzero((starts >= 0).any(axis=1))
    for batch in iter_batches(
        active[components[entry_points[active]].argsort(kind="stable")], TILE_SIZE
    ):
        seeds = starts[batch][starts[batch] >= 0]
        min_query_id = query_ids[batch].min()
        is_candidate = np.ones(len(ids), bool)
        is_home_seen = np.zeros(len(ids), bool)
        steps = vector_graph.expand_range(
            points, edges, queries[batch], seeds, min_similarity, is_candidate
        )
        visited, is_match = [], []
        for members, similarities in steps:
            visited.append(members)
            is_match.append(similarities >= threshold)
            matched_homes = home_indices[
                members[is_match[-1].all(axis=1) & (ids[members] != min_query_id)]
            ]
            if not is_home_seen[matched_homes].all():
                is_home_seen[matched_homes] = True
                is_candidate[:] = np.where(
                    is_remote, ~is_home_seen[home_indices], ids > min_query_id
                )
        yield batch, np.concatenate(visited), np.vstack(is_match)


def _find_points_in_range(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_similarity: float,
) -> np.ndarray:
    """Find each query's in-range points by greedy search from the medoids and its entry point.

    The entry point itself is excluded, and unused slots are set to -1.
    """
    medoids = vector_graph.find_medoids(points)
    in_range = np.full((len(queries), beam), -1)
    for batch in iter_batches(np.arange(len(queries))):
        batch_queries = queries[batch].astype(points.dtype)
        starts = np.column_stack(
            [np.tile(medoids, (len(batch), 1)), entry_points[batch]]
        )
        candidates = vector_graph.greedy_search(
            points, adjacency, batch_queries, starts, beam
        )
        is_in_range = (points[candidates] @ batch_queries[:, :, None])[
            :, :, 0
        ] >= min_similarity
        is_in_range &= candidates != entry_points[batch, None]
        in_range[batch, : candidates.shape[1]] = np.where(is_in_range, candidates, -1)
    return in_range


def _route_to_next_regions(
    query_indices: np.ndarray,
    home_regions: np.ndarray,
    ids: np.ndarray,
    is_match: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield ``(query, region, entry point)`` rows routing queries to their matches' home regions."""
    for home_region in np.unique(home_regions[is_match.any(axis=1)]):
        member_rows = np.flatnonzero(home_regions == home_region)
        entry_points = member_rows[is_match[member_rows].argmax(axis=0)]
        routes = np.column_stack(
            [query_indices, np.full(len(query_indices), home_region), ids[entry_points]]
        )
        yield routes[is_match[entry_points, np.arange(len(query_indices))]]


def _merge_components(
    leader: np.ndarray, a: np.ndarray, b: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Return the component labels after adding the links between ``b`` and ``a``.

    The full edge list is never materialized. In each pass, every node on either side picks one link
    to another component, which halves the number of components left to merge.
    """
    while (is_unmerged := is_link & (leader[a] != leader[b, None])).any():
        rows = is_unmerged.any(axis=1)
        columns = is_unmerged.any(axis=0)
        sources = np.concatenate([a[is_unmerged.argmax(axis=1)[rows]], a[columns]])
        targets = np.concatenate([b[rows], b[is_unmerged.argmax(axis=0)[columns]]])
        merged = compute_component_labels(leader[sources], leader[targets], len(leader))
        leader = merged.astype(leader.dtype)[leader]
    return leader


def _build_vector_results(
    deduped_df: DataFrame, nodes: DataFrame, search_results: DataFrame
) -> DataFrame:
    """Return the ``vec_id`` and ``result`` (link count and component id) of each linked vector."""
    link_counts = search_results.groupBy("node").agg(*sums("links"))
    components = find_connected_components(
        search_results.selectExpr("node AS a", "leader AS b")
    )
    result = struct(
        expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        coalesce("component", "node").alias("component_id"),
    )
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("shard", "content", result.alias("result"))
    )
    return skew_safe_join(
        deduped_df, linked_nodes, ["shard", "content"], "inner"
    ).select("vec_id", "result")


def _compute_ground_truth(
    work: Workspace, nodes: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Compute ``true_partners``, the brute-force neighbor count, for sampled nodes with a link.

    Each label's queries are hash-partitioned into blocks, and every block is compared with every
    partition of the label's nodes. Blocks run sequentially, so only one block's shuffle files are
    on disk at a time.
    """

    def count_neighbors(partition: pa.Table, block: pa.Table) -> pa.Table:
        return _count_exact_neighbors(block, partition, threshold)

    nodes = nodes.select("shard", "node", "vector")
    is_query = col("node") % AUDIT_SAMPLE_INTERVAL == 0
    block_count = ceil(count_if(is_query) / block_size).alias("blocks")
    with open_workspace(nodes.sparkSession) as scratch:
        sizes, (max_blocks,) = scratch.store_measured(
            nodes.groupBy("shard").agg(F.count("*").alias("size"), block_count),
            F.max("blocks"),
        )
        queries, counts = (
            skew_safe_join(nodes.where(is_query), sizes, ["shard"], "inner"),
            [],
        )
        for block_id in range(max_blocks or 1):
            block = queries.where(pmod(xxhash64("node"), col("blocks")) == block_id)
            cogrouped = salted_cogroup(
                nodes, block, sizes.where(col("blocks") > block_id), block_size
            )
            counts += [
                scratch.store(
                    cogrouped.applyInArrow(
                        count_neighbors, "node long, true_partners long"
                    )
                )
            ]
        return work.store(
            union_by_name(*counts).groupBy("node").agg(*sums("true_partners"))
        )


def _count_exact_neighbors(
    queries: pa.Table, nodes: pa.Table, threshold: float
) -> pa.Table:
    """Count neighbors by prefiltering all pairs in float32 and verifying candidates in float64."""
    query_vectors = to_unit_vectors(queries["vector"])
    points = to_unit_vectors(nodes["vector"])
    queries_f32 = query_vectors.astype(np.float32)
    points_f32 = points.astype(np.float32)
    min_similarity = threshold - (points.shape[1] + 4) * float(np.finfo(np.float32).eps)
    query_ids = queries["node"].to_numpy()
    ids = nodes["node"].to_numpy()
    counts = np.zeros(len(query_vectors), np.int64)
    for batch in iter_batches(np.arange(len(query_vectors)), TILE_SIZE):
        batch_queries = queries_f32[batch]
        for tile in iter_batches(np.arange(len(points)), TILE_SIZE):
            is_candidate = batch_queries @ points_f32[tile].T >= min_similarity
            if (has_candidate := is_candidate.any(axis=1)).any():
                a = batch[has_candidate]
                b = tile[is_candidate[has_candidate].any(axis=0)]
                is_link = (query_vectors[a] @ points[b].T >= threshold) & (
                    query_ids[a, None] != ids[b]
                )
                counts[a] += is_link.sum(axis=1)
    return pa.table(
        {"node": query_ids[counts > 0], "true_partners": counts[counts > 0]}
    )


def _compute_min_recall(
    ground_truth: DataFrame, search_results: DataFrame
) -> float | None:
    """Return the minimum of overall recall and each neighbor-count bucket's mean per-node recall.

    Nodes with 1, 2-3, 4-7, ... neighbors are averaged separately, so the many easy links in a large
    cluster cannot mask missed isolated pairs. Search results contain no false positives.
    """
    neighbor_counts = (
        search_results.join(ground_truth, "node", "left_semi")
        .groupBy("node")
        .agg(*sums("partners"))
    )
    buckets = (
        ground_truth.join(neighbor_counts, "node", "left")
        .fillna(0, "partners")
        .groupBy(length(F.bin("true_partners")))
        .agg(
            expr("avg(partners / true_partners) AS recall"),
            *sums("partners", "true_partners"),
        )
    )
    return buckets.selectExpr(
        "least(min(recall), sum(partners) / sum(true_partners))"
    ).first()[0]
