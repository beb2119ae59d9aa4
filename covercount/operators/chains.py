"""Resolve parent chains to their roots by pointer jumping, in O(log n) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from covercount.operators.joins import union_by_name
from covercount.storage.scratch import materialize


def find_roots(parent_pointers: DataFrame) -> DataFrame:
    """Return the ``root`` and the number of ``hops`` to it for each ``node`` with a ``parent``.

    Both are null if the path enters a cycle. Each iteration points every unresolved node at its
    ancestor's ancestor, doubling the distance covered. The unresolved node closest to a root is
    always resolved, so if an iteration resolves nothing, all remaining paths lead to cycles.
    """
    current = materialize(
        parent_pointers.selectExpr(
            "node", "parent AS ancestor", "1L AS hops", "false AS is_finished"
        )
    )
    is_finished = col("is_finished")
    jump_cols = [
        "node",
        coalesce("further_ancestor", "ancestor").alias("ancestor"),
        (col("hops") + coalesce("further_hops", lit(0))).alias("hops"),
        coalesce("further_is_finished", lit(True)).alias("is_finished"),
    ]
    resolved: list[DataFrame] = []
    while True:
        ancestor_lookup = union_by_name(current, *resolved).toDF(
            "ancestor", "further_ancestor", "further_hops", "further_is_finished"
        )
        resolved.append(current.where(is_finished))
        updated = (
            current.where(~is_finished)
            .join(ancestor_lookup, "ancestor", "left")
            .select(*jump_cols)
        )
        current = materialize(updated)
        if (
            current.where(~is_finished).isEmpty()
            or current.where(is_finished).isEmpty()
        ):
            break
    return union_by_name(current, *resolved).select(
        "node",
        when(is_finished, col("ancestor")).alias("root"),
        when(is_finished, col("hops")).alias("hops"),
    )
