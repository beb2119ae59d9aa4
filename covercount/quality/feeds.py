"""Latency, ordering and completeness checks for the change feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from covercount.functions.basics import true_condition_names
from covercount.functions.calendar import seconds_between, wall_clock
from covercount.operators.changes import CHANGE_ORDER, DELETE, INSERT, has_op
from covercount.operators.joins import union_by_name
from covercount.operators.ordered import OrderedGroups, min_following
from covercount.sources.schemas import SCHEMAS, id_column
from covercount.storage.scratch import materialize


def compute_feed_lateness(
    reservation_changes: DataFrame, slot_changes: DataFrame
) -> DataFrame:
    """Compute delivery metrics per feed and change date.

    ``missed_day`` counts changes that arrived on a later day. ``overtaken`` counts those that arrived
    out of order, after a later change to the same row. Only ``deliveries`` includes duplicates.
    """
    deliveries = union_by_name(
        _select_deliveries(
            reservation_changes, "reservation_changes", "reservation_id"
        ),
        _select_deliveries(slot_changes, "slot_changes", "slot_id"),
    )
    distinct_changes = materialize(
        deliveries.groupBy(deliveries.columns).agg(count("*").alias("copies"))
    )
    changes_by_key = OrderedGroups.of(
        distinct_changes, ["feed", "row_id"], CHANGE_ORDER
    )
    changed_at = col("changed_at")
    received_at = col("received_at")
    return (
        changes_by_key.scan(first_later_arrival=min_following(received_at))
        .rows.groupBy("feed", changed_at.cast("date").alias("change_date"))
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("changes"),
            F.max(seconds_between(changed_at, received_at)).alias("max_delay_seconds"),
            count_if(received_at.cast("date") > changed_at.cast("date")).alias(
                "missed_day"
            ),
            count_if(received_at > col("first_later_arrival")).alias("overtaken"),
        )
    )


def find_feed_gaps(
    snapshot: DataFrame,
    changes: DataFrame,
    table_name: str,
    started_at: datetime,
    extracted_at: datetime,
) -> DataFrame:
    """Find rows with a change missing from the feed between ``started_at`` and ``extracted_at``.

    A streaming job cannot detect these gaps; they only appear when the feed is reconciled against
    the extract. ``problem`` is one of:

    - ``lost_delete``: the row exists after replaying the feed but is not in the extract.
    - ``lost_insert``: an extracted row's latest change is a delete, or the row was created in the
      period but has no insert in the feed.
    - ``lost_update``: the replayed values differ from the extract (see ``differing_columns``), or
      an older row was updated in the period but never appears in the feed.
    """

    def is_in_period(name: str) -> Column:
        return (col(name) >= wall_clock(started_at)) & (
            col(name) < wall_clock(extracted_at)
        )

    key_col = id_column(table_name)
    compare_cols = [
        name for name in SCHEMAS[table_name] if name not in (key_col, "updated_at")
    ]
    after_image = when(~has_op(DELETE), struct(*compare_cols))
    replayed = (
        changes.where(col("changed_at") < wall_clock(extracted_at))
        .groupBy(key_col)
        .agg(
            max_by(after_image, struct(*CHANGE_ORDER)).alias("fed"),
            bool_or(has_op(INSERT)).alias("has_insert"),
        )
    )
    feed_row = col("fed")
    snapshot_row = col("stored")
    has_insert = col("has_insert")
    gap_type = (
        when(snapshot_row.isNull(), when(feed_row.isNotNull(), "lost_delete"))
        .when(
            is_in_period("stored.created_at") & ~has_insert.eqNullSafe(True),
            "lost_insert",
        )
        .when(has_insert.isNull(), when(is_in_period("updated_at"), "lost_update"))
        .when(feed_row.isNull(), "lost_insert")
        .when(~feed_row.eqNullSafe(snapshot_row), "lost_update")
    )
    diff_cols = true_condition_names(
        {name: ~feed_row[name].eqNullSafe(snapshot_row[name]) for name in compare_cols}
    )
    can_compare = (col("problem") == "lost_update") & feed_row.isNotNull()
    extracted = snapshot.select(
        key_col, "updated_at", struct(*compare_cols).alias("stored")
    )
    return (
        replayed.join(extracted, key_col, "full")
        .withColumn("problem", gap_type)
        .where(col("problem").isNotNull())
        .select(
            lit(table_name).alias("source_table"),
            col(key_col).alias("row_id"),
            "problem",
            when(can_compare, array_join(diff_cols, ", ")).alias("differing_columns"),
        )
    )


def _select_deliveries(changes: DataFrame, feed_name: str, key_col: str) -> DataFrame:
    return changes.select(
        lit(feed_name).alias("feed"),
        col(key_col).alias("row_id"),
        *CHANGE_ORDER,
        "received_at",
    )
