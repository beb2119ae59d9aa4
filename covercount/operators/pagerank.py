"""Weighted PageRank with a guaranteed relative error bound."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from covercount.functions.basics import sum_or_zero, sums
from covercount.operators.joins import skew_safe_join
from covercount.storage.scratch import materialize, open_workspace

# A node's outgoing edges are salted into parts of about this size to avoid skew from hub nodes.
EDGES_PER_PART = 100_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 9e-4,
    max_steps: int = 500,
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and ``score``. Scores sum to 1.

    ``edges`` has ``source``, ``target`` and ``weight`` columns and should be materialized. Edges
    are shuffled once; each iteration shuffles only scores. The score of a dangling node (one with
    no outgoing edges) is distributed evenly across all nodes.

    Every node gets the same base score in an iteration. Once no score changes by more than a given
    fraction of that base, the relative error is at most twice that fraction. ``tolerance`` bounds
    this error. Raises ``RuntimeError`` if the scores do not converge within ``max_steps``.
    """
    dangling_sum = sum_or_zero(when(col("weight_out") == 0, col("score")))
    max_delta = F.max(F.abs(col("score") - col("earlier")))
    with open_workspace(nodes.sparkSession) as workspace:
        initial_scores = _with_weights(nodes, edges).withColumn("score", lit(1.0))
        initial_scores, (node_count, edge_count, dangling_mass) = (
            workspace.store_measured(
                initial_scores, count("*"), sum_or_zero("edges_out"), dangling_sum
            )
        )
        scores = initial_scores
        with _cache_normalized_edges(
            edges, initial_scores, edge_count
        ) as normalized_edges:
            for _ in range(max_steps):
                base = 1 - damping + damping * dangling_mass / max(node_count, 1)
                prev_scores = scores
                scores, (delta, dangling_mass) = workspace.store_measured(
                    _propagate_scores(prev_scores, normalized_edges, base, damping),
                    max_delta,
                    dangling_sum,
                )
                if prev_scores is not initial_scores:
                    workspace.free(prev_scores)
                if not node_count or delta <= base * tolerance / 2:
                    score = try_divide("score", lit(node_count)).alias("score")
                    return materialize(
                        scores.select("node", "weight_in", "weight_out", score)
                    )
    raise RuntimeError(f"PageRank did not converge in {max_steps} steps")


def _with_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, 0L, source, 0L, weight, 1L)"
        " AS (node, weight_in, weight_out, edges_out)"
    )
    all_nodes = endpoints.union(nodes.selectExpr("node", "0L", "0L", "0L"))
    totals = all_nodes.groupBy("node").agg(
        *sums("weight_in", "weight_out", "edges_out")
    )
    return totals.withColumn("parts", ceil(col("edges_out") / EDGES_PER_PART))


@contextmanager
def _cache_normalized_edges(
    edges: DataFrame, nodes: DataFrame, edge_count: int
) -> Iterator[DataFrame]:
    """Cache edges with their normalized weight (``share``), partitioned and sorted by the join key.

    Caching preserves lineage, so partitions on a lost executor are recomputed from stored tables.
    """
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(2, min(max_partitions, edge_count // EDGES_PER_PART))
    normalized_edges = (
        skew_safe_join(
            edges, nodes.withColumnRenamed("node", "source"), ["source"], "inner"
        )
        .withColumn("part", pmod(xxhash64("target"), "parts"))
        .selectExpr("source", "part", "target", "weight / weight_out AS share")
        .repartition(num_partitions, "source", "part")
        .sortWithinPartitions("source", "part")
    )
    try:
        # The planner only sees the cache's partitioning once it is materialized.
        normalized_edges.persist().count()
        yield normalized_edges
    finally:
        normalized_edges.unpersist()


def _propagate_scores(
    scores: DataFrame, normalized_edges: DataFrame, base: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration on scores scaled to a mean of 1."""
    source_scores = scores.where("parts > 0").selectExpr(
        "node AS source", "explode(sequence(0, parts - 1)) AS part", "score"
    )
    contributions = normalized_edges.join(source_scores, ["source", "part"]).selectExpr(
        "target AS node", "score * share AS received"
    )
    return (
        scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *sums("weight_in", "weight_out", "parts"),
            F.sum("score").alias("earlier"),
            (sum_or_zero("received") * damping + base).alias("score"),
        )
    )
