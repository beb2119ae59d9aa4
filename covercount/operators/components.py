"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new pseudo-random ranks and merges every node into the lowest-ranked node
among itself and its neighbours. The graph shrinks by a constant factor per iteration regardless of
topology, so even a long chain takes O(log n) iterations, each cheaper than the last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from covercount.operators.joins import skew_safe_join
from covercount.storage.scratch import materialize, open_workspace

# Iteration limit, well above the number expected for a graph of 2**63 nodes.
MAX_STEPS = 200

# Target partition size, so that task and file counts decrease as the graph shrinks.
EDGES_PER_TASK = 100_000


def connected_components(
    raw_edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    small_graph_threshold: int = 0,
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (smallest node ID) and its ``size``.

    ``raw_edges`` has columns ``a`` and ``b``; direction and duplicates are ignored. Once
    contraction leaves fewer than ``small_graph_threshold`` edges, ``small_graph_solver`` replaces
    the remaining iterations. It receives those edges and must map every ``node`` in them to a
    single ``leader`` per component.
    """
    with open_workspace(raw_edges.sparkSession) as workspace:
        edges, edge_count = workspace.store_counted(_normalize_edges(raw_edges))
        leader_mappings: list[DataFrame] = []
        while edge_count or not leader_mappings:
            if len(leader_mappings) == MAX_STEPS:
                raise RuntimeError(
                    f"{edge_count} edges remain after {MAX_STEPS} contractions"
                )
            if leader_mappings and edge_count < small_graph_threshold:
                leader_mappings.append(workspace.store(small_graph_solver(edges)))
                break
            num_partitions = edge_count // EDGES_PER_TASK + 2
            leaders = workspace.store(
                _choose_leaders(edges, seed=len(leader_mappings)).coalesce(
                    num_partitions
                )
            )
            leader_mappings.append(leaders)
            contracted = _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
            previous_edges, (edges, edge_count) = edges, workspace.store_counted(
                contracted.coalesce(num_partitions)
            )
            workspace.free(previous_edges)

        members = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            members = _replace_with_leaders(mapping, "leader", members)
        members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_safe_join(members, components, ["leader"]).drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a ``leader`` for each ``node``.

    Partial aggregation reduces the edges of high-degree nodes before the shuffle.
    """
    rank_a = xxhash64(lit(seed), "a")
    rank_b = xxhash64(lit(seed), "b")
    min_rank_endpoint = when(rank_a <= rank_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_rank_endpoint, least(rank_a, rank_b)).alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = df.join(
        leaders.select("node", "leader").toDF(column, "_next"), column, "left"
    )
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
