"""Find the alternative slots that were available when each booking was refused.

An *offer* is a time interval during which a slot was available. Joining every refusal to every
offer at its venue would be quadratic for busy venues. Instead, refusals are indexed by time per
venue and party size, and each offer's index range is decomposed into aligned *spans* (dyadic
intervals) of 1, 2, 4, ... refusals. A refusal belongs to one span per level, and every offer in
that span was available to it. Within a span, the nearest slot is then adjacent in sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    struct,
    when,
)

from covercount.functions.basics import known
from covercount.functions.calendar import seconds_between, slot_start
from covercount.functions.status import AVAILABLE, FAILED
from covercount.operators.asof import join_latest
from covercount.operators.changes import (
    CHANGE_ORDER,
    DELETE,
    has_op,
    has_status_after_change,
)
from covercount.operators.joins import skew_safe_join, union_by_name
from covercount.operators.ordered import (
    OrderedGroups,
    following,
    last_non_null,
    previous,
    running_sum,
)
from covercount.operators.ranking import top_n_per_group
from covercount.storage.scratch import materialize

_AVAILABILITY_KEYS = ["venue_id", "party_size"]
_SPAN_KEYS = [*_AVAILABILITY_KEYS, "level", "span"]


def find_alternative_slots(
    reservation_changes: DataFrame, slot_changes: DataFrame
) -> DataFrame:
    """Count the ``alternatives`` for each reservation's first refusal and find the nearest one.

    An alternative is another slot at the requested slot's venue that, at refusal time, was
    available, had capacity for the party and had not started. Ties are broken by lowest slot id.
    The count is null unless the party size is positive and the requested slot was known then.
    """
    slot_states = materialize(_build_availability_intervals(slot_changes))
    refusals = join_latest(
        _get_first_refusals(reservation_changes), slot_states, "slot_id", *CHANGE_ORDER
    )
    is_requested_slot_open = expr(
        "changed_at < match.open_until AND party_size <= match.seats"
    )
    refusals = materialize(
        refusals.select("*", "match.venue_id", "match.start")
        .withColumn("is_open_itself", is_requested_slot_open.eqNullSafe(True))
        .drop("match", "change_id")
    )
    valid_refusals = refusals.where(
        known("venue_id", "start") & (col("party_size") > 0)
    )
    timeline = materialize(_build_event_timeline(valid_refusals, slot_states))
    alternative_counts = timeline.where(known("reservation_id")).selectExpr(
        "reservation_id", "open_offers - int(is_open_itself) AS alternatives"
    )
    return (
        refusals.selectExpr("reservation_id", "slot_id", "changed_at AS refused_at")
        .join(alternative_counts, "reservation_id", "left")
        .join(_find_nearest_alternatives(timeline), "reservation_id", "left")
    )


def _get_first_refusals(changes: DataFrame) -> DataFrame:
    first_change = F.min(struct(*CHANGE_ORDER, "slot_id", "party_size")).alias("first")
    refusals = (
        changes.where(has_status_after_change(FAILED))
        .groupBy("reservation_id")
        .agg(first_change)
    )
    return materialize(refusals.select("reservation_id", "first.*"))


def _build_availability_intervals(changes: DataFrame) -> DataFrame:
    """Deduplicate slot changes and add ``open_until``, the end of each availability interval."""
    is_not_deleted = ~has_op(DELETE)
    slot_states = changes.select(
        "slot_id",
        *CHANGE_ORDER,
        when(is_not_deleted, col("venue_id")).alias("venue_id"),
        when(is_not_deleted, slot_start()).alias("start"),
        when(has_status_after_change(AVAILABLE), col("remaining_capacity")).alias(
            "seats"
        ),
    )
    slot_histories = OrderedGroups.of(slot_states.distinct(), ["slot_id"], CHANGE_ORDER)
    slot_states = slot_histories.scan(replaced_at=following("changed_at")).rows
    open_until = when(known("seats", "start"), least("replaced_at", "start"))
    return slot_states.withColumn("open_until", open_until).drop("replaced_at")


def _build_event_timeline(refusals: DataFrame, slot_states: DataFrame) -> DataFrame:
    """Union refusals with offer start and end events.

    Adds running counts of refusals (``asks``) and available offers (``open_offers``).
    """
    offers = slot_states.where("changed_at < open_until")
    offers = skew_safe_join(
        offers, refusals.select(*_AVAILABILITY_KEYS).distinct(), ["venue_id"], "inner"
    )
    offer_events = offers.where("party_size <= seats").selectExpr(
        *(*_AVAILABILITY_KEYS, "change_id", "slot_id", "start"),
        "stack(2, changed_at, 1, open_until, -1) AS (changed_at, step)",
    )
    # Offer events have a null reservation_id, so they sort first on timestamp ties.
    events = union_by_name(offer_events, refusals.withColumn("step", lit(0)))
    ordered_events = OrderedGroups.of(
        events, _AVAILABILITY_KEYS, ["changed_at", "reservation_id", "change_id"]
    )
    is_refusal = known("reservation_id").cast("int")
    return ordered_events.scan(
        asks=running_sum(is_refusal), open_offers=running_sum("step")
    ).rows


def _find_nearest_alternatives(timeline: DataFrame) -> DataFrame:
    """Return ``alternative_slot_id`` and ``shift_seconds`` for each refusal with an alternative."""
    offers = materialize(_aggregate_offers_by_span(timeline))
    levels = offers.select(*_AVAILABILITY_KEYS, "level").distinct()
    refusals = skew_safe_join(
        timeline.where(known("reservation_id")), levels, _AVAILABILITY_KEYS, "inner"
    ).selectExpr(
        *(*_AVAILABILITY_KEYS, "level", "reservation_id", "slot_id", "start"),
        "shiftright(asks - 1, level) AS span",
    )
    first_slot, second_slot = (
        when(col("rank") == n, struct("slot_id", "start")) for n in (1, 2)
    )
    neighbours = (
        OrderedGroups.of(
            union_by_name(offers, refusals),
            _SPAN_KEYS,
            ["start", "reservation_id", "rank"],
        )
        .scan(
            before=previous(first_slot),
            runner_up=last_non_null(second_slot),
            later=following(first_slot),
        )
        .scan(
            earlier=last_non_null(when(col("rank") == 1, array(first_slot, "before")))
        )
        .rows.where(known("reservation_id"))
    )
    candidates = array(get("earlier", 0), get("earlier", 1), "runner_up", "later")
    shift_seconds = seconds_between(col("start"), col("other.start"))
    sort_key = struct(
        F.abs(shift_seconds),
        col("other.slot_id").alias("alternative_slot_id"),
        shift_seconds.alias("shift_seconds"),
    )
    return (
        neighbours.withColumn("other", explode(candidates))
        .where("other.slot_id != slot_id")
        .groupBy("reservation_id")
        .agg(F.min(sort_key).alias("best"))
        .select("reservation_id", "best.alternative_slot_id", "best.shift_seconds")
    )


def _aggregate_offers_by_span(timeline: DataFrame) -> DataFrame:
    """Return the two lowest available slot ids per span and start time.

    Two are needed because one of them may be the requested slot.
    """
    index_ranges = (
        timeline.where(known("change_id"))
        .groupBy(*_AVAILABILITY_KEYS, "change_id", "slot_id", "start")
        .agg(F.min("asks").alias("low"), F.max("asks").alias("high"))
        .where("low < high")
        .withColumn("level", expr("explode(sequence(0, length(bin(high - low)) - 1))"))
    )
    low = -_span_index(-col("low"))
    high = _span_index(col("high"))
    # Emit only unpaired boundary spans; sibling pairs merge into a span at the next level.
    unpaired = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    spans = (
        index_ranges.where(low < high)
        .withColumn("span", explode(unpaired))
        .where(known("span"))
    )
    group_keys = [*_SPAN_KEYS, "start"]
    return top_n_per_group(
        spans.select(*group_keys, "slot_id"), group_keys, ["slot_id"], 2
    )


def _span_index(refusal_index: Column) -> Column:
    """Floor-divide a refusal index by the row's span length, ``2 ** level``."""
    return call_function("shiftright", refusal_index, col("level"))
