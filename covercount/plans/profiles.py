"""SCD Type 2 history of each user's age group and gender, built from raw JSON profile messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from covercount.operators.joins import union_by_name
from covercount.operators.ordered import OrderedGroups, following, previous, running_sum
from covercount.sources.profile_messages import (
    PROFILE_SCHEMA,
    parse_messages,
    deduplicate_profiles,
)
from covercount.sources.schemas import SCHEMAS, Schema
from covercount.storage.scratch import open_workspace
from covercount.storage.tables import KeyedTable

_PARSED_SCHEMA = {**SCHEMAS["profile_updates"], "is_valid": "boolean", **PROFILE_SCHEMA}
_VERSION_KEY = ["user_id", "version"]
_HISTORY_SCHEMA = {
    "user_id": "bigint",
    "version": "int",
    **PROFILE_SCHEMA,
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}


def build_profile_versions(profiles: DataFrame) -> DataFrame:
    """Return one row per profile change, valid until the next. The latest has a null ``valid_to``."""
    updates = profiles.withColumn("profile", struct(*PROFILE_SCHEMA))
    versions = (
        OrderedGroups.of(updates, ["user_id"], ["saved_at"])
        .scan(earlier=previous("profile"))
        .where(~col("profile").eqNullSafe(col("earlier")))
        .scan(version=running_sum(lit(1)), valid_to=following("saved_at"))
    )
    return versions.rows.withColumns(
        {"version": col("version").cast("int"), "valid_from": col("saved_at")}
    ).select(*_HISTORY_SCHEMA)


class ProfileHistory:
    """The ``history`` table and a ``quarantine`` table for invalid messages, under ``output``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        def open_table(name: str, schema: Schema, *keys: str) -> KeyedTable:
            return KeyedTable(spark, f"{output}/{name}", schema, keys)

        self._parsed = open_table(
            "parsed_messages", _PARSED_SCHEMA, "user_id", "message_id"
        )
        self.history = open_table("profile_history", _HISTORY_SCHEMA, *_VERSION_KEY)
        self.quarantine = open_table(
            "invalid_messages", SCHEMAS["profile_updates"], "message_id"
        )

    def load(self, messages: DataFrame) -> None:
        """Load new messages and rebuild the history of the affected users only.

        Late-arriving messages are merged with earlier loads in event-time order. Messages are
        marked as processed last, so an interrupted load is safe to rerun.
        """
        version = self._parsed.next_version()
        processed = self._parsed.read_matching(messages, "message_id")
        payload_if_invalid = when(~col("is_valid"), col("payload"))
        parsed = (
            parse_messages(messages)
            .withColumn("payload", payload_if_invalid)
            .distinct()
        )
        with open_workspace(messages.sparkSession) as workspace:
            new_messages = workspace.store(
                parsed.join(processed, "message_id", "left_anti")
            )
            self.quarantine.upsert(new_messages.where(~col("is_valid")), version)

            valid_messages = new_messages.where("is_valid")
            existing = self._parsed.read_matching(valid_messages, "user_id")
            updates = workspace.store(
                deduplicate_profiles(union_by_name(existing, valid_messages))
            )
            stale_keys = self.history.read_matching(
                valid_messages, "user_id", version
            ).select(_VERSION_KEY)
            profile_versions = build_profile_versions(updates).join(
                stale_keys, _VERSION_KEY, "full"
            )
            self.history.upsert(
                profile_versions, version, remove_if=col("valid_from").isNull()
            )
            self._parsed.upsert(new_messages, version)
