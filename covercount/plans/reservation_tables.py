"""Reservation tables published for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from covercount.functions.calendar import month_label
from covercount.report.visitors import successful
from covercount.storage.replica import Replica
from covercount.storage.tables import VersionedTable

SUCCESSFUL_SCHEMA = {
    "reservation_id": "bigint",
    "user_id": "bigint",
    "slot_id": "bigint",
    "venue_id": "bigint",
    "reservation_date": "date",
    "party_size": "int",
    "month": "string",
}


def publish_successful(reservations: DataFrame, output: str) -> VersionedTable:
    """Overwrite the table of successful reservations, partitioned by visit month.

    Rebalancing gives each month a few well-sized files and still spreads large months across tasks.
    """
    path = f"{output}/successful_reservations"
    table = VersionedTable(
        reservations.sparkSession, path, SUCCESSFUL_SCHEMA, ["month"]
    )
    successful_df = successful(reservations).withColumn(
        "month", month_label("reservation_date")
    )
    table.replace(successful_df.select(*SUCCESSFUL_SCHEMA).hint("rebalance", "month"))
    return table


def merge_reservations(
    reservations: DataFrame, changes: DataFrame, output: str
) -> Replica:
    """Merge ``changes`` into the replica, initializing it from ``reservations`` on the first run."""
    replica = Replica(
        reservations.sparkSession, f"{output}/reservations", "reservations"
    )
    replica.start_from(reservations)
    replica.merge(changes)
    return replica
