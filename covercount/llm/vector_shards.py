"""Partition vectors into overlapping clusters that each fit in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from covercount.llm.arrays import to_list_array
from covercount.llm.vector_graph import iter_batches, fit_centroids
from covercount.operators.joins import skew_safe_join, union_by_name
from covercount.storage.scratch import Workspace

MAX_CENTROIDS = 1024
# Approximate sample size per centroid for fitting. All vectors are assigned afterwards.
SAMPLES_PER_CENTROID = 32
MAX_LEVELS = 30
# More clusters separate more close pairs, so the overlap increases by one for each of these
# multiples of the shard size that is exceeded.
OVERLAP_STEPS = (2, 8, 24)
# Ratio of shard capacity to average cluster size. Clusters are capped at twice the average.
_HEADROOM = 2.1
_ASSIGNMENT_BATCH_SIZE = 8192


def partition_into_shards(
    workspace: Workspace, nodes: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Recursively split oversized shards and return one row per ``shard`` and ``node``.

    The input ``shard`` is a blocking key: only nodes that share it can end up together. Any shard
    larger than ``shard_size`` is clustered, and each of its nodes is assigned to the ``overlap``
    nearest clusters with spare capacity (more for larger shards), until all shards are small enough.
    ``is_home`` marks the shard reached by following a node's first assignment at every level. The
    output omits the vectors. Centroids are never collected to the driver, so their number is not
    limited by a single machine.
    """
    assignments = nodes.select("shard", "node", "vector", lit(True).alias("is_home"))
    finished = []
    for depth in range(MAX_LEVELS):
        sizes = assignments.groupBy("shard").agg(count("*").alias("size"))
        oversized, num_oversized = workspace.store_counted(
            sizes.where(col("size") > shard_size)
        )
        if not num_oversized:
            return union_by_name(*finished, assignments).drop("vector")
        finished.append(assignments.join(oversized, "shard", "left_anti"))
        members = assignments.join(oversized, "shard")
        if depth:
            members = members.join(nodes.select("node", "vector"), "node")
        assignments = workspace.store(
            _split_shards(members, oversized, shard_size, overlap)
        )
    raise RuntimeError(f"some shards are still too large after {MAX_LEVELS} splits")


def build_local_shards(
    points: np.ndarray, shard_size: int, overlap: int
) -> list[np.ndarray]:
    """Partition one task's points into overlapping shards and return each shard's point indices."""
    if len(points) <= shard_size:
        return [np.arange(len(points))]
    overlap += sum(len(points) > step * shard_size for step in OVERLAP_STEPS)
    num_clusters = int(np.ceil(len(points) * _HEADROOM * overlap / shard_size))
    rng = np.random.default_rng(len(points))
    sample = points[rng.permutation(len(points))[: num_clusters * SAMPLES_PER_CENTROID]]
    clusters = _assign_clusters(
        points, fit_centroids(sample, num_clusters), overlap, rng
    ).ravel()
    order = clusters.argsort(kind="stable")
    return np.split(order // overlap, np.flatnonzero(np.diff(clusters[order])) + 1)


def salted_cogroup(
    large_df: DataFrame, small_df: DataFrame, sizes: DataFrame, bucket_size: int
) -> PandasCogroupedOps:
    """Cogroup by ``shard``, salting ``large_df`` by ``node`` and replicating ``small_df`` per salt.

    ``sizes`` holds the ``size`` of each shard in ``large_df``.
    """
    salt_counts = sizes.select("shard", ceil(col("size") / bucket_size).alias("parts"))
    node_salt = pmod(xxhash64("node"), col("parts"))
    all_salts = explode(sequence(lit(0), col("parts") - 1))

    def salt_and_group(df: DataFrame, salt: Column) -> GroupedData:
        salted = (
            skew_safe_join(df, salt_counts, ["shard"], "inner")
            .withColumn("part", salt)
            .drop("parts")
        )
        # Create fresh column references to avoid ambiguity when both sides share a source table.
        return salted.toDF(*salted.columns).groupBy("shard", "part")

    return salt_and_group(large_df, node_salt).cogroup(
        salt_and_group(small_df, all_salts)
    )


def to_unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """L2-normalize vectors in double precision. They must be non-zero and of equal dimension."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_shards(
    members: DataFrame, sizes: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Split each shard into clusters averaging about half of ``shard_size``."""

    def fit_shard_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("ticket", "ascending"), ("node", "ascending")])
        points = to_unit_vectors(sample["vector"]).astype(np.float32)
        centroids = fit_centroids(points, sample["centres"][0].as_py())
        return pa.table({"shard": sample["shard"][:1], "centres": [centroids.ravel()]})

    def assign_batch(batch: pa.Table, shard_centroids: pa.Table) -> pa.Table:
        batch, shard_overlap = batch.sort_by("node"), batch["overlap"][0].as_py()
        points = to_unit_vectors(batch["vector"]).astype(np.float32)
        centroids = (
            shard_centroids["centres"][0].values.to_numpy().reshape(-1, points.shape[1])
        )
        rng = np.random.default_rng(
            [abs(batch[name][0].as_py()) for name in ("shard", "node")]
        )
        clusters = _assign_clusters(points, centroids, shard_overlap, rng)
        cluster_lists = to_list_array(
            clusters.ravel(), np.arange(len(batch) + 1) * shard_overlap
        )
        return batch.select(["shard", "node", "is_home"]).append_column(
            "clusters", cluster_lists
        )

    size = col("size")
    extra_overlap = sum(
        (size > step * shard_size).cast("int") for step in OVERLAP_STEPS
    )
    members = members.withColumn("overlap", overlap + extra_overlap)
    num_centroids = least(
        ceil(size * _HEADROOM * col("overlap") / shard_size), lit(MAX_CENTROIDS)
    )
    shard_centroids = (
        members.withColumns(
            {"centres": num_centroids, "ticket": xxhash64("shard", "node")}
        )
        .where(pmod("ticket", "size") < col("centres") * SAMPLES_PER_CENTROID)
        .groupBy("shard")
        .applyInArrow(fit_shard_centroids, "shard long, centres array<float>")
    )
    return (
        salted_cogroup(
            members.drop("size"), shard_centroids, sizes, _ASSIGNMENT_BATCH_SIZE
        )
        .applyInArrow(
            assign_batch, "shard long, node long, is_home boolean, clusters array<long>"
        )
        .select("*", posexplode("clusters").alias("choice", "cluster"))
        .withColumn("shard", xxhash64("shard", "cluster"))
        .selectExpr("shard", "node", "is_home AND choice = 0 AS is_home")
    )


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray, overlap: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to its ``overlap`` nearest clusters, capped at twice the average size.

    Near-duplicates share the same nearest centroid, so no split would separate them without the cap.
    Overflow from a full cluster goes to each point's next nearest one. First choices are accepted in
    random order, so each piece is an unbiased sample of the group. Later choices are accepted by
    distance, which keeps close pairs together.
    """
    similarities = points @ centres.T
    assignments = np.empty((len(points), overlap), np.int64)
    capacity = np.full(len(centres), -(-2 * assignments.size // len(centres)))
    for choice in range(overlap):
        pending = rng.permutation(len(points))
        while len(pending):
            nearest = np.concatenate(
                [similarities[batch].argmax(axis=1) for batch in iter_batches(pending)]
            )
            order = np.lexsort(
                [-similarities[pending, nearest], nearest] if choice else [nearest]
            )
            pending, nearest = pending[order], nearest[order]
            is_accepted = (
                np.arange(len(nearest)) - np.searchsorted(nearest, nearest)
                < capacity[nearest]
            )
            assignments[pending[is_accepted], choice] = nearest[is_accepted]
            similarities[pending[is_accepted], nearest[is_accepted]] = -np.inf
            accepted_counts = np.bincount(nearest[is_accepted], minlength=len(centres))
            capacity -= accepted_counts
            similarities[:, (capacity == 0) & (accepted_counts > 0)] = -np.inf
            pending = pending[~is_accepted]
    return assignments
