"""Graph analytics on venues linked by guests and accounts linked by phones and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from covercount.operators.components import connected_components
from covercount.operators.joins import skew_safe_join
from covercount.operators.ordered import OrderedGroups, previous
from covercount.operators.overlap import find_overlapping_sets
from covercount.operators.pagerank import pagerank
from covercount.report.visitors import successful
from covercount.storage.scratch import materialize


def compute_venue_affinity(reservations: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard similarity for venue pairs with at least ``min_shared`` guests in common."""
    visits = successful(reservations, "user_id", "venue_id")
    guests = materialize(
        visits.selectExpr("venue_id AS set_id", "user_id AS member").distinct()
    )
    guest_counts = guests.groupBy("set_id").count()
    pairs = find_overlapping_sets(guests, min_shared)
    pairs = skew_safe_join(pairs, guest_counts.toDF("set_a", "guests_a"), ["set_a"])
    pairs = skew_safe_join(pairs, guest_counts.toDF("set_b", "guests_b"), ["set_b"])
    return pairs.selectExpr(
        "set_a AS venue_a",
        "set_b AS venue_b",
        "shared AS shared_guests",
        "shared / (guests_a + guests_b - shared) AS similarity",
    )


def compute_venue_pagerank(reservations: DataFrame) -> DataFrame:
    """Compute each venue's PageRank over the transitions between guests' consecutive visits."""
    order_by = ["reservation_date", "reservation_id"]
    visits = successful(reservations, "user_id", "venue_id", "reservation_date")
    ordered_visits = OrderedGroups.of(
        visits.select("user_id", *order_by, "venue_id"), ["user_id"], order_by
    )
    transitions = materialize(
        ordered_visits.scan(source=previous("venue_id"))
        .rows.groupBy("source", col("venue_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    ranks = pagerank(
        transitions.selectExpr("target AS node"), transitions.where("source != target")
    )
    return ranks.toDF("venue_id", "moves_in", "moves_out", "score")


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Assign each user to a connected component of accounts linked by shared contact tokens.

    Each token links its users only to its lowest user id, so a widely shared device such as a
    kiosk produces a star graph instead of a clique.
    """
    user_tokens = users.select("user_id", explode("contact_keys").alias("token")).where(
        "token != ''"
    )
    shared_tokens = (
        user_tokens.groupBy("token")
        .agg(
            F.min("user_id").alias("first_holder"),
            F.max("user_id").alias("last_holder"),
        )
        .where(col("first_holder") < col("last_holder"))
    )
    edges = skew_safe_join(user_tokens, shared_tokens, ["token"], "inner")
    components = connected_components(
        edges.selectExpr("first_holder AS a", "user_id AS b")
    )
    return users.join(components, col("user_id") == col("node"), "left").select(
        "user_id",
        coalesce("component", "user_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
