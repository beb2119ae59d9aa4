"""Mix sources to target weights with weighted fair queueing, using built-in Spark expressions.

Each source is a queue of its documents, shuffled once per epoch. A copy's virtual finish time is
the queue's cumulative word count through that copy, divided by the source's share of the mix. All
copies are sorted by finish time and truncated at the budget, so the target proportions hold
throughout the mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from covercount.functions.basics import sum_or_zero
from covercount.llm.columns import WORD_PATTERN, join_lookup, unused_column_name
from covercount.operators.joins import skew_safe_join
from covercount.storage.scratch import Workspace, materialize, open_workspace


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    return coalesce(*cases, lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return get(
        lit([float(weight) for weight in weights]), (col("rank") - 1) % len(weights)
    )


@dataclass(frozen=True)
class Mix:
    """A mixing plan for ``docs``: document sizes, per-source targets and the output schedule."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size and usage in the mix, with its source's size and target."""
        copy_stats = self.schedule.groupBy("key").agg(
            count("*").alias("n_copies"), F.min("position").alias("first_position")
        )
        n_copies = coalesce("n_copies", lit(0))
        return (
            skew_safe_join(self.sizes, self.sources, ["source"])
            .join(copy_stats, "key", "left")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                (col("size") * n_copies).alias("taken"),
                "source",
                n_copies.alias("n_copies"),
                "first_position",
            )
        )

    def rows(self, position_col: str | None = None) -> DataFrame:
        """Return the input rows in mix order, one per scheduled copy.

        If ``position_col`` is given, add a column of that name with the 1-based position.
        """
        key_col = unused_column_name(self.docs)
        deduplicated = self.docs.withColumn(key_col, _document_key()).dropDuplicates(
            [key_col]
        )
        order_col = position_col or unused_column_name(deduplicated)
        mixed = join_lookup(
            deduplicated, col(key_col), self.schedule.toDF(key_col, order_col), "inner"
        )
        ordered = mixed.drop(key_col).orderBy(order_col)
        return ordered if position_col else ordered.drop(order_col)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a mix by ``source``, with a budget of ``budget_share`` times the total word count.

    ``weight`` is an expression over ``source`` and its 1-based ``rank``. The budget is allocated by
    weight, with each source capped at ``max_epochs`` times its word count and any excess
    redistributed to the others. A source falls short of its target by less than one document. The
    result is deterministic for a given input and ``seed``, regardless of partitioning; ties in
    finish time are broken by source rank.

    Null sources and ids are treated as ordinary values. Null texts and texts without words have
    size 0 and are excluded, as are sources without a positive weight. Texts are never truncated.
    Rows are deduplicated on id, source and text. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = materialize(
        docs.select(
            _document_key().alias("key"), "source", word_count.alias("size")
        ).distinct()
    )
    budget = budget_share * sizes.agg(sum_or_zero("size")).first()[0]

    with open_workspace(docs.sparkSession) as workspace:
        sources = materialize(
            _compute_source_targets(workspace, sizes, weight, budget, max_epochs)
        )
        copies = (
            skew_safe_join(
                sizes.where("size > 0"),
                sources.where("target > 0"),
                ["source"],
                "inner",
            )
            .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
            .withColumn("ticket", xxhash64(lit(seed), "epoch", "key"))
            .select("key", "size", "rank", "target", "epoch", "ticket")
        )
        queued = _with_running_sums(
            workspace, copies, ["rank"], ["epoch", "ticket", "key"], queued="size"
        )
        finish_times = queued.select(
            "key",
            "size",
            "rank",
            (col("queued") / col("target") * budget).alias("finish"),
        )
        served = _with_running_sums(
            workspace,
            workspace.store(finish_times),
            [],
            ["finish", "rank", "key"],
            served="size",
            position=lit(1),
        )
        schedule = materialize(
            served.where(col("served") <= budget).select("key", "position")
        )
    return Mix(docs, sizes, sources, schedule)


def _document_key() -> Column:
    """Build the document key in its stored type, since a later cast would trigger a shuffle."""
    content_hash = xxhash64(col("source").isNull(), "source", "text")
    return struct("doc_id", content_hash.alias("content")).cast(
        "struct<doc_id: long, content: long>"
    )


def _compute_source_targets(
    workspace: Workspace,
    sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(limit, weight * level)``.

    With sources sorted by descending limit-to-weight ratio, each prefix is a candidate set of
    uncapped sources. Every candidate gives a lower bound on the shared level, and the correct one
    gives the maximum.
    """
    totals = workspace.store(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked = _with_running_sums(
        workspace, totals, [], [asc_nulls_last("source")], rank=lit(1)
    )
    sources = workspace.store(
        ranked.withColumn(
            "weight", greatest(weight.cast("double"), lit(0.0))
        ).withColumn(
            "limit",
            when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0),
        )
    )
    capacity_order = [(col("limit") / col("weight")).desc(), "rank"]
    candidates = _with_running_sums(
        workspace,
        sources.where("weight > 0"),
        [],
        capacity_order,
        open_weight="weight",
        open="limit",
    )
    capped_total = sources.agg(F.sum("limit")).scalar() - col("open")
    levels = candidates.select(
        ((budget - capped_total) / col("open_weight")).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    target = least(col("limit").cast("double"), col("weight") * level)
    return sources.select("source", "rank", "source_size", target.alias("target"))


def _with_running_sums(
    workspace: Workspace,
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column | str,
) -> DataFrame:
    """Add a running sum of each value, grouped by ``group_by`` and ordered by ``order_by``.

    Rows are range-partitioned, which splits even large groups, and materialized so that retried
    tasks see the same boundaries. Each partition is summed independently, then offset by the totals
    of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = workspace.store(partitioned)
    totals = partitioned.groupBy(*group_by, "range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(*(F.sum(name).over(offset_window).alias(name) for name in values))
    running_window = Window.partitionBy(*group_by, "range").orderBy(*order_by)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    running_sums = {
        name: F.sum(value).over(running_window) + coalesce(col("lift")[name], lit(0))
        for name, value in values.items()
    }
    with_offsets = partitioned.join(
        totals.select(*group_by, "range", offsets.alias("lift")), [*group_by, "range"]
    )
    return with_offsets.withColumns(running_sums).drop("range", "lift")
