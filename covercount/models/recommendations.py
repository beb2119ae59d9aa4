"""Item-to-item venue recommendations.

Two venues are linked when a guest's first visits to them are consecutive. A venue's score for a
guest is the greater of its strongest link from any visited venue and its overall popularity. Each
candidate list is sorted once. For a guest who has visited ``n`` venues, the ``top_n`` unvisited
ones lie within the first ``n + top_n`` positions of the lists, which gives exact results without a
cross join of guests and venues. The lists are sparse: even for a guest who has visited every
venue, each link is read only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    least,
    lit,
    nvl2,
    sequence,
)

from covercount.operators.joins import (
    broadcast_if_small,
    skew_safe_join,
    union_by_name,
    with_total,
)
from covercount.operators.ordered import OrderedGroups, previous, running_sum
from covercount.operators.ranking import top_n_per_group
from covercount.report.visitors import successful
from covercount.storage.scratch import materialize

# Half-life of a first visit's weight, so that the scores of closed venues decay.
HALF_LIFE_DAYS = 180

# Smoothing term added to a venue's total link weight, so that a few links cannot inflate a score.
PRIOR_WEIGHT = 3.0

# Weight of a venue's share of all guests relative to an equal share of a visited venue's links.
POPULARITY_WEIGHT = 0.3


def recommend_venues(
    reservations: DataFrame, cutoff: date, top_n: int = 5
) -> DataFrame:
    """Recommend the ``top_n`` unvisited venues per guest, based on visits before ``cutoff``."""
    interactions = materialize(_build_interactions(reservations, cutoff))
    ranked_lists = OrderedGroups.of(
        materialize(_build_candidate_lists(interactions)),
        ["origin"],
        ["weakness", "venue_id"],
    ).scan(place=running_sum(lit(1)))
    list_entries = materialize(ranked_lists.rows.drop("weakness"))
    positions = _select_candidate_positions(interactions, list_entries, top_n)
    candidates = (
        skew_safe_join(
            positions, broadcast_if_small(list_entries), ["origin", "place"], "inner"
        )
        .groupBy("user_id", "venue_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["user_id", "venue_id"], "left_anti")
    )
    top_venues = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "venue_id"], top_n
    )
    return top_venues.select("user_id", "rank", "venue_id", "score")


def _build_interactions(reservations: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per guest and venue. Decimal weights keep sums independent of row order."""
    age_days = datediff(lit(cutoff), "discovered_on")
    return (
        successful(reservations, "user_id", "venue_id")
        .where(col("reservation_date") < cutoff)
        .groupBy("user_id", "venue_id")
        .agg(F.min("reservation_date").alias("discovered_on"))
        .withColumn(
            "weight", F.pow(0.5, age_days / HALF_LIFE_DAYS).cast("decimal(7,6)")
        )
    )


def _build_candidate_lists(interactions: DataFrame) -> DataFrame:
    """Score the venues linked to each ``origin``. A null origin scores all venues by popularity."""
    transitions = (
        OrderedGroups.of(interactions, ["user_id"], ["discovered_on", "venue_id"])
        .scan(earlier=previous("venue_id"))
        .rows.where(col("earlier").isNotNull())
    )
    symmetric_links = transitions.selectExpr(
        "stack(2, earlier, venue_id, venue_id, earlier) AS (origin, venue_id)", "weight"
    )
    links = (
        union_by_name(symmetric_links, interactions.select("venue_id", "weight"))
        .groupBy("origin", "venue_id")
        .agg(F.sum("weight").alias("weight"))
    )
    share = col("weight") / (col("total") + PRIOR_WEIGHT)
    score = nvl2("origin", share, share * POPULARITY_WEIGHT)
    return with_total(links, "weight", "total", ["origin"]).select(
        "origin", "venue_id", score.alias("score"), (-score).alias("weakness")
    )


def _select_candidate_positions(
    interactions: DataFrame, list_entries: DataFrame, top_n: int
) -> DataFrame:
    """Return every list and position (``place``) that could hold one of a guest's top venues."""
    visited_counts = interactions.groupBy("user_id").agg(count("*").alias("known"))
    list_lengths = list_entries.groupBy("origin").agg(count("*").alias("length"))
    user_origins = interactions.select("user_id", col("venue_id").alias("origin"))
    user_lists = union_by_name(
        skew_safe_join(user_origins, visited_counts, ["user_id"]), visited_counts
    )
    positions = sequence(lit(1), least(col("known") + top_n, "length"))
    return skew_safe_join(user_lists, list_lengths, ["origin"], "inner").select(
        "user_id", "origin", explode(positions).alias("place")
    )
