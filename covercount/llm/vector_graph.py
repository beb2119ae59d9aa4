"""A flat Vamana graph with robust pruning over one region of unit vectors (Subramanya et al., 2019).

An adjacency matrix has one row of neighbours per point, padded with -1. A shard is an array of
point indices. All functions are vectorized over points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from covercount.llm.arrays import lengths_to_offsets, offsets_to_row_indices

NUM_MEDOIDS = 8
# Number of points pruned or searched per batch, to bound memory usage.
BATCH_SIZE = 256
# Side length of a cosine similarity matrix that fits in the CPU cache.
TILE_SIZE = 512


class AdjacencyLists(NamedTuple):
    """CSR adjacency lists: the neighbours of point ``i`` are ``targets[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    targets: np.ndarray

    def leaving(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edges of ``points`` as (source indices into ``points``, targets)."""
        edge_offsets = lengths_to_offsets(
            self.offsets[points + 1] - self.offsets[points]
        )
        source_indices = offsets_to_row_indices(edge_offsets)
        shifts = self.offsets[points] - edge_offsets[:-1]
        return source_indices, self.targets.take(
            shifts.take(source_indices) + np.arange(len(source_indices))
        )


def iter_batches(
    rows: np.ndarray, batch_size: int = BATCH_SIZE
) -> Iterator[np.ndarray]:
    """Yield consecutive batches of at most ``batch_size`` rows."""
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def fit_centroids(
    points: np.ndarray, num_clusters: int, num_iterations: int = 5
) -> np.ndarray:
    """Fit spherical k-means, initialized with evenly spaced points in input order."""
    centroids = points[np.arange(num_clusters) * len(points) // num_clusters]
    dim = points.shape[1]
    for _ in range(num_iterations):
        labels = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in iter_batches(points)]
        )
        flat_indices = labels[:, None] * dim + np.arange(dim)
        sums = np.bincount(
            flat_indices.ravel(), points.ravel(), centroids.size
        ).reshape(centroids.shape)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: the point nearest to each of ``NUM_MEDOIDS`` centroids."""
    return np.unique((fit_centroids(points, NUM_MEDOIDS) @ points.T).argmax(axis=1))


def build_graph(
    points: np.ndarray,
    degree: int,
    beam: int,
    alpha: float,
    shards: Sequence[np.ndarray] = (),
) -> np.ndarray:
    """Merge each point's nearest neighbours across its shards, add reverse edges, and prune.

    Each point gets about ``beam`` candidates in total. ``shards`` defaults to a single shard
    containing all points.
    """
    all_nodes = np.arange(len(points))
    shards = shards or [all_nodes]
    overlap = np.bincount(np.concatenate(shards)).max()
    nearest = np.full((len(points), -(-beam // overlap), overlap), -1)
    shard_counts = np.zeros(len(points), int)
    for shard in shards:
        similarities = points[shard] @ points[shard].T
        rows = np.arange(len(shard))
        similarities[rows, rows] = -np.inf
        for rank in range(min(nearest.shape[1], len(shard) - 1)):
            best = similarities.argmax(axis=1)
            nearest[shard, rank, shard_counts[shard]] = shard[best]
            similarities[rows, best] = -np.inf
        shard_counts[shard] += 1

    nearest = nearest.reshape(len(points), -1)
    targets, incoming = _top_incoming_edges(all_nodes, nearest, degree)
    candidates = np.hstack([nearest, np.full((len(points), degree), -1)])
    candidates[targets, -degree:] = incoming
    return np.vstack(
        [
            robust_prune(points, batch, candidates[batch], alpha, degree)
            for batch in iter_batches(all_nodes)
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    degree: int,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node with Vamana's RobustPrune.

    Repeatedly selects the nearest candidate and drops the candidates that are more than ``alpha``
    times closer to it than to the node.
    """
    rows = np.arange(len(nodes))
    vectors = points[candidates]
    distances = _euclidean_distance(vectors, points[nodes])
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    neighbours = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        selected = candidates[rows, nearest]
        neighbours[:, slot] = np.where(
            np.isfinite(distances[rows, nearest]), selected, -1
        )
        is_occluded = alpha * _euclidean_distance(vectors, points[selected]) < distances
        distances[is_occluded | (candidates == selected[:, None])] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest points found for each query by best-first beam search."""
    rows = np.arange(len(queries))
    # Flattened visited mask with one row per query. Each row's first slot is for the -1 padding.
    row_offsets = rows[:, None] * (len(points) + 1) + 1
    is_visited = np.zeros(len(queries) * (len(points) + 1), bool)
    is_visited[row_offsets - 1] = True
    candidates, distances, is_open = (
        np.zeros((len(queries), 0), dtype) for dtype in (int, "f4", bool)
    )
    neighbours = entry_points
    while True:
        is_new = ~is_visited.take(row_offsets + neighbours)
        is_visited.put(row_offsets + neighbours, True)
        new_distances = np.where(
            is_new,
            _euclidean_distance(points.take(neighbours, axis=0), queries),
            np.inf,
        )
        distances = np.hstack([distances, new_distances])
        top_k = (
            distances.argsort(axis=1, kind="stable")[:, :beam]
            + rows[:, None] * distances.shape[1]
        )
        candidates = np.hstack([candidates, neighbours]).take(top_k)
        distances = distances.take(top_k)
        is_open = np.hstack([is_open, is_new]).take(top_k)
        if not is_open.any():
            return np.where(np.isfinite(distances), candidates, -1)
        to_expand = rows, is_open.argmax(axis=1)
        neighbours = np.where(
            is_open[to_expand][:, None], adjacency[candidates[to_expand]], -1
        )
        is_open[to_expand] = False


def build_range_edges(
    points: np.ndarray,
    adjacency: np.ndarray,
    shards: Sequence[np.ndarray],
    min_similarity: float,
) -> AdjacencyLists:
    """Build bidirectional edges whose endpoints could both be in range of the same query.

    In range means a cosine similarity of at least ``min_similarity``. Near-duplicates saturate each
    other's neighbour lists, which would disconnect them from other points in range. Extra edges
    through hubs of unbounded degree prevent this: any two points of a shard that are in range of
    each other are connected by a path that stays in range.
    """
    all_nodes = np.arange(len(points))
    radius = np.sqrt(2 - 2 * min_similarity)
    distances = np.vstack(
        [
            _euclidean_distance(points[adjacency[batch]], points[batch])
            for batch in iter_batches(all_nodes)
        ]
    )
    distances[adjacency < 0] = np.inf
    sources, slots = np.nonzero(distances <= 2 * radius)
    pairs = [np.stack([sources, adjacency[sources, slots]])]
    has_close_neighbour = distances[:, 0] <= radius
    for shard in shards:
        if len(close_nodes := shard[has_close_neighbour[shard]]):
            pairs.append(
                close_nodes[_build_hub_edges(points[close_nodes], min_similarity)]
            )
    src, dst = np.hstack(pairs)
    edge_keys = np.sort(
        np.concatenate([src * len(points) + dst, dst * len(points) + src])
    )
    sources, targets = np.divmod(
        edge_keys[np.diff(edge_keys, prepend=-1) > 0], len(points)
    )
    return AdjacencyLists(
        lengths_to_offsets(np.bincount(sources, minlength=len(points))), targets
    )


def expand_range(
    points: np.ndarray,
    edges: AdjacencyLists,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_similarity: float,
    is_required: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand every reached point whose cosine similarity to any query is at least ``min_similarity``.

    All queries share one traversal, with no limit on the number of results. Yields each reached
    point once, in batches, with one row of similarities per point in the input precision. A point
    with no undiscovered neighbours is skipped unless it is set in ``is_required``, which the caller
    may update between batches.
    """
    is_visited, is_discovered = np.zeros((2, len(points)), bool)
    is_discovered[entry_points] = True
    while len(frontier := np.flatnonzero(is_discovered & ~is_visited)[:TILE_SIZE]):
        is_visited[frontier] = True
        source_indices, targets = edges.leaving(frontier)
        is_new = ~is_discovered[targets]
        source_indices = source_indices[is_new]
        targets = targets[is_new]
        should_score = is_required[frontier]
        in_range = np.zeros(len(frontier), bool)
        should_score[source_indices] = True
        similarities = points[frontier[should_score]] @ queries.T
        if len(source_indices):
            in_range[should_score] = similarities.max(axis=1) >= min_similarity
            is_discovered[targets[in_range[source_indices]]] = True
        yield frontier[should_score], similarities


def _build_hub_edges(points: np.ndarray, min_similarity: float) -> np.ndarray:
    """Connect each point's hub, the first point in its range, to all other points in that range.

    Returns a two-row array of sources and targets.
    """
    in_range = points @ points.T >= min_similarity
    point_hubs = in_range.argmax(axis=1)
    order = point_hubs.argsort()
    hubs, group_starts = np.unique(point_hubs[order], return_index=True)
    hub_bitsets = np.bitwise_or.reduceat(
        np.packbits(in_range, axis=1)[order], group_starts
    )
    rows, targets = np.nonzero(np.unpackbits(hub_bitsets, axis=1).view(bool))
    return np.stack([hubs[rows], targets])[:, hubs[rows] != targets]


def _euclidean_distance(vectors: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each unit vector in ``vectors[i]`` to ``origins[i]``."""
    return np.sqrt((2 - 2 * (vectors @ origins[:, :, None])[:, :, 0]).clip(min=0))


def _top_incoming_edges(
    nodes: np.ndarray, edges: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge targets and, for each, the ``degree`` sources that rank it highest."""
    slots, rows = np.nonzero(edges.T >= 0)
    order = edges[rows, slots].argsort(kind="stable")
    sources = nodes[rows[order]]
    edge_targets = edges[rows, slots][order]
    targets, group_starts, group_ids = np.unique(
        edge_targets, return_index=True, return_inverse=True
    )
    ranks = np.arange(len(edge_targets)) - group_starts[group_ids]
    in_top_k = ranks < degree
    incoming = np.full((len(targets), degree), -1)
    incoming[group_ids[in_top_k], ranks[in_top_k]] = sources[in_top_k]
    return targets, incoming
