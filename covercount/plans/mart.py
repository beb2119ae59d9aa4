"""A denormalized bookings table, so that dashboards do not need to query the database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from covercount.analytics.demand_patterns import with_day_kind
from covercount.functions.basics import known
from covercount.functions.calendar import month_label
from covercount.functions.status import SUCCESS, has_status
from covercount.operators.ordered import OrderedGroups, running_sum
from covercount.report.customers import clean_users
from covercount.sources.schemas import Source
from covercount.storage.tables import VersionedTable

_BOOKING_SCHEMA = {
    "reservation_id": "bigint",
    "user_id": "bigint",
    "slot_id": "bigint",
    "venue_id": "bigint",
    "reservation_date": "date",
    "party_size": "int",
    "status": "string",
    "channel": "string",
}
MART_SCHEMA = {
    **_BOOKING_SCHEMA,
    "month": "string",
    "is_holiday": "boolean",
    "reservation_time": "int",
    "region": "string",
    "category": "string",
    "age_group": "string",
    "gender": "string",
    "visitors": "int",
    "visit_number": "bigint",
}


def enrich_bookings(source: Source) -> DataFrame:
    """Enrich every reservation with slot, venue, user and calendar attributes.

    Rows with unmatched foreign keys are kept with nulls. ``visitors`` sums to the report's monthly
    totals, and ``visit_number`` numbers each user's dated, successful reservations from 1.

    The user join reuses the shuffle that numbers the visits. Venue strings and calendar columns are
    added last to keep them out of the other joins' shuffles.
    """
    is_visit = has_status(SUCCESS) & known("user_id", "reservation_date")
    by_user = OrderedGroups.of(
        source.read("reservations").select(*_BOOKING_SCHEMA),
        ["user_id"],
        ["reservation_date", "reservation_id"],
    )
    numbered = by_user.scan(visits=running_sum(is_visit.cast("int")))
    visitors = coalesce(when(has_status(SUCCESS), col("party_size")), lit(0))
    derived_cols = {
        "month": month_label("reservation_date"),
        "is_holiday": when(known("reservation_date"), col("day_kind") == "holiday"),
        "visitors": visitors,
    }
    slots = source.read("reservation_slots").select("slot_id", "reservation_time")
    bookings = (
        numbered.rows_with(clean_users(source.read("users")))
        .withColumn("visit_number", when(is_visit, col("visits")))
        .join(slots, "slot_id", "left")
        .join(
            source.read("venues").select("venue_id", "region", "category"),
            "venue_id",
            "left",
        )
    )
    enriched = with_day_kind(bookings, source.read("holidays"))
    return enriched.withColumns(derived_cols).select(*MART_SCHEMA)


def publish_mart(source: Source, output: str) -> VersionedTable:
    """Overwrite the booking mart, partitioned by month. A failed run keeps the previous version."""
    table = VersionedTable(
        source.spark, f"{output}/booking_mart", MART_SCHEMA, ["month"]
    )
    table.replace(enrich_bookings(source).hint("rebalance", "month"))
    return table
