"""Ingest text dumps of historical slots exported from venues' legacy booking systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from covercount.operators.joins import union_by_name
from covercount.sources.dump_lines import FIELD_PARSERS, parse_lines
from covercount.sources.schemas import SCHEMAS
from covercount.storage.scratch import materialize
from covercount.storage.tables import KeyedTable

_SLOT_SCHEMA = {
    "line_id": "bigint",
    "venue_id": "bigint",
    **{name: SCHEMAS["reservation_slots"][name] for name in FIELD_PARSERS},
}
_QUARANTINE_SCHEMA = {**SCHEMAS["slot_dump_lines"], "reject_reason": "string"}


class SlotDumpTables:
    """The ``slots`` table and a ``quarantine`` table for rejected lines, under ``output``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.slots = KeyedTable(
            spark, f"{output}/dumped_slots", _SLOT_SCHEMA, ["line_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{output}/rejected_lines", _QUARANTINE_SCHEMA, ["line_id"]
        )

    def load(self, lines: DataFrame) -> None:
        """Insert each line into ``slots`` or ``quarantine``, skipping lines already loaded.

        The parsed lines are materialized first; otherwise filtering on ``reject_reason`` would
        repeat all the parsing.
        """
        is_rejected = col("reject_reason").isNotNull()
        raw_line_if_rejected = when(is_rejected, col("raw_line"))
        parsed = materialize(
            parse_lines(lines).withColumn("raw_line", raw_line_if_rejected)
        )
        self.slots.insert_missing(parsed.where(~is_rejected))
        self.quarantine.insert_missing(parsed.where(is_rejected))

    def outcomes(self) -> DataFrame:
        """Return every loaded line with either its parsed fields or its ``reject_reason``."""
        return union_by_name(self.slots.read(), self.quarantine.read().drop("raw_line"))
