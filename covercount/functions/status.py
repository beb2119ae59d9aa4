"""Slot and reservation status constants and comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, collate

AVAILABLE = "AVAILABLE"
SOLD_OUT = "SOLD_OUT"
CLOSED = "CLOSED"
SLOT_STATUSES = (AVAILABLE, SOLD_OUT, CLOSED)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
CANCELLED = "CANCELLED"
PENDING = "PENDING"
RESERVATION_STATUSES = (SUCCESS, FAILED, CANCELLED, PENDING)


def collate_case_insensitive(text: Column) -> Column:
    """Apply a case-, accent- and width-insensitive collation, as many databases do."""
    return collate(text, "UNICODE_CI_AI")


def has_status(status: str, ignore_case: bool = False) -> Column:
    """Return whether the row's status equals ``status``. Null-safe: a null status gives false.

    Only the exact comparison can be pushed down into a Parquet scan.
    """
    status_col = col("status")
    return (
        collate_case_insensitive(status_col) if ignore_case else status_col
    ).eqNullSafe(status)
