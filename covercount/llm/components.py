"""Group near-duplicate pairs into connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from covercount.operators.components import connected_components
from covercount.session import ship_package

# Graph contraction finishes in a single task once the edge count falls below this limit (16 MB).
MAX_EDGES_IN_A_TASK = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its smallest reachable node as ``component``."""
    ship_package(links.sparkSession)
    return connected_components(
        links, _label_in_single_partition, MAX_EDGES_IN_A_TASK
    ).select("node", "component")


def compute_component_labels(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the smallest node in its component."""
    labels = np.arange(node_count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    return edges.coalesce(1).mapInArrow(_label_edge_batches, "node long, leader long")


def _label_edge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    labels = nodes[compute_component_labels(*endpoints.reshape(2, -1), len(nodes))]
    yield pa.record_batch({"node": nodes, "leader": labels})
