"""Helpers for change data capture (CDC) feeds.

Each change holds the full row after an insert, update or delete, and may be late or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from covercount.functions.status import has_status

INSERT, UPDATE, DELETE = "I", "U", "D"

# Sort keys that put a row's changes in event-time order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def has_op(*ops: str) -> Column:
    """Return whether the change's operation is one of ``ops``."""
    return col("op").isin(*ops)


def has_status_after_change(status: str) -> Column:
    """Return whether the row exists after the change and has the given status."""
    return ~has_op(DELETE) & has_status(status)


def to_signed_rows(replacements: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand each new ``row`` and the one it ``replaced`` into rows with a ``sign`` of 1 and -1.

    Adding the signed values to a stored sum updates it incrementally. Deleted and null rows are
    dropped.
    """
    signed_states = array(
        struct(lit(1).alias("sign"), col("row").alias("state")),
        struct(lit(-1).alias("sign"), col("replaced").alias("state")),
    )
    signed_rows = replacements.select(*passthrough_cols, inline(signed_states))
    return signed_rows.where(~col("state.deleted")).select(
        *passthrough_cols, "sign", "state.*"
    )
