"""Exact set overlap join using prefix filtering (Chaudhuri et al., ICDE 2006).

A self-join on member is quadratic in the member's frequency. Each set is therefore split into a
suffix of its ``min_overlap - 1`` most frequent members and a prefix of the rest, and only prefixes
generate candidate pairs. There are no false negatives: of ``min_overlap`` shared members, the least
frequent is in both prefixes. Suffix members are then counted by direct lookups. A member of nearly
every set thus generates no candidates, unless there are enough such members that nearly every pair
is a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from covercount.operators.joins import skew_safe_join
from covercount.operators.ranking import top_n_per_group
from covercount.storage.scratch import materialize

# Approximate number of sets per block. Blocks spread a member's candidate pairs across tasks.
BLOCK_SIZE = 128


def find_overlapping_sets(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Return pairs ``set_a < set_b`` whose ``shared`` member count is at least ``min_overlap``.

    ``memberships`` must have distinct (``set_id``, ``member``) rows and should be materialized.
    """
    if min_overlap < 2:
        raise ValueError(
            "with a minimum below 2, every two sets of a member would be a result"
        )
    pairs = _generate_candidate_pairs(
        materialize(apply_prefix_filter(memberships, min_overlap))
    )
    lookup_df = memberships.selectExpr("set_id AS other_id", "member", "1 AS is_held")
    for suffix_index in range(min_overlap - 1):
        remaining_members = min_overlap - 2 - suffix_index
        pairs = (
            pairs.withColumn("member", get("aside", suffix_index))
            .join(lookup_df, ["other_id", "member"], "left")
            .withColumn("shared", col("shared") + coalesce("is_held", lit(0)))
            .where(col("shared") + remaining_members >= min_overlap)
            .drop("is_held")
        )
    return pairs.select(
        least("set_id", "other_id").alias("set_a"),
        greatest("set_id", "other_id").alias("set_b"),
        "shared",
    )


def apply_prefix_filter(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Return the prefix memberships, each with its set's suffix (``aside``) and ``cut``.

    Members are sorted by ``degree``, the number of sets that contain them, and then by id. ``cut``
    is the sort key at which the set's suffix starts.
    """
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    shared_members = skew_safe_join(
        memberships, degrees.where(col("degree") > 1), ["member"], "inner"
    )
    sort_key = struct("degree", "member")
    suffix_members = sort_array(collect_list(sort_key))["member"]
    suffixes = (
        top_n_per_group(
            shared_members,
            ["set_id"],
            [desc("degree"), desc("member")],
            min_overlap - 1,
        )
        .groupBy("set_id")
        .agg(suffix_members.alias("aside"), F.min(sort_key).alias("cut"))
    )
    return skew_safe_join(shared_members, suffixes, ["set_id"], "inner").where(
        sort_key < col("cut")
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Count the shared prefix members per pair of sets. ``set_id`` has the lower ``cut``.

    Any shared member in the other set's suffix also sorts at or after that cutoff, so the first
    set's suffix (``aside``) contains all the members that remain to be counted.
    """
    num_blocks = ceil(col("degree") / BLOCK_SIZE)
    salted = prefixes.withColumn("block", pmod(xxhash64("set_id"), num_blocks))
    replicated = prefixes.select(
        "member",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        struct("cut", "set_id").alias("other"),
    )
    return (
        salted.join(replicated, ["member", "block"])
        .where(struct("cut", "set_id") < col("other"))
        .groupBy("set_id", col("other.set_id").alias("other_id"), "aside")
        .agg(count("*").alias("shared"))
    )
