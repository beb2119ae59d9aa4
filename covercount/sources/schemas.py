"""Declared schemas of the source tables. The first column of each is the row or message ID."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, substring_index, when

from covercount.functions.parsing import clock_seconds

Schema = Mapping[str, str]

_SLOT_FIELDS = {
    "slot_id": "bigint",
    "venue_id": "bigint",
    "reservation_date": "date",
    "reservation_time": "int",
    "max_capacity": "int",
    "remaining_capacity": "int",
    "status": "string",
    "created_at": "timestamp_ntz",
}
_RESERVATION_FIELDS = {
    "reservation_id": "bigint",
    "user_id": "bigint",
    "slot_id": "bigint",
    "venue_id": "bigint",
    "reservation_date": "date",
    "party_size": "int",
    "status": "string",
    "channel": "string",
    "rebooked_from": "bigint",
    "request_note": "string",
    "created_at": "timestamp_ntz",
}
_CHANGE_FIELDS = {"change_id": "bigint", "op": "string"}
_DELIVERY_FIELDS = {"changed_at": "timestamp_ntz", "received_at": "timestamp_ntz"}

SCHEMAS: Mapping[str, Schema] = {
    "reservation_slots": {**_SLOT_FIELDS, "updated_at": "timestamp_ntz"},
    "reservations": {**_RESERVATION_FIELDS, "updated_at": "timestamp_ntz"},
    "users": {
        "user_id": "bigint",
        "age_group": "string",
        "gender": "string",
        "contact_keys": "array<string>",
        "created_at": "timestamp_ntz",
    },
    "venues": {
        "venue_id": "bigint",
        "venue_name": "string",
        "region": "string",
        "category": "string",
        "dining_minutes": "int",
    },
    "slot_changes": {**_CHANGE_FIELDS, **_SLOT_FIELDS, **_DELIVERY_FIELDS},
    "reservation_changes": {
        **_CHANGE_FIELDS,
        **_RESERVATION_FIELDS,
        **_DELIVERY_FIELDS,
    },
    "profile_updates": {
        "message_id": "bigint",
        "user_id": "bigint",
        "saved_at": "timestamp_ntz",
        "payload": "string",
    },
    "slot_dump_lines": {
        "line_id": "bigint",
        "venue_id": "bigint",
        "raw_line": "string",
    },
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
}


class Source(Protocol):
    """Interface for reading source tables by name."""

    spark: SparkSession

    def read(self, table: str, status: str | None = None) -> DataFrame:
        """Read the table with its declared types. Implementations may filter by ``status``."""


class SchemaError(ValueError):
    """A required column is missing from a source table or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def id_column(table: str) -> str:
    """Return the name of the table's ID column."""
    return next(iter(SCHEMAS[table]))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Missing columns are omitted rather than filled with nulls, so jobs that need them fail while
    other jobs still run.
    """
    expected_types = SCHEMAS[table]
    if df.dtypes == list(expected_types.items()):
        return df
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    return df.select(
        *(
            _cast_column(name, actual_types[name], expected_types[name])
            for name in expected_types
            if name in actual_types
        )
    )


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Raise one ``SchemaError`` listing any ``columns`` that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = SCHEMAS[table]
    errors = [
        f"{table}.{name} should be {expected_types[name]} but is {actual_types.get(name, 'missing')}"
        for name in columns
        if actual_types.get(name) != expected_types[name]
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column, handling database representations of times, arrays and missing dates."""
    value = col(name)
    if name == "reservation_time" and source_type.startswith(("string", "time")):
        time_str = substring_index(value.cast("string"), " ", -1)
        value = when(time_str.contains(":"), clock_seconds(time_str)).otherwise(
            time_str.cast("int")
        )
    elif source_type == "string" and target_type.startswith("array"):
        value = from_json(value, target_type, {"mode": "FAILFAST"})
    elif source_type == "string" and target_type in ("date", "timestamp_ntz"):
        value = when(~value.startswith("0000-00-00"), value)
    return value.cast(target_type).alias(name)
