"""Validation rules for the report's source tables, checked before a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from covercount.functions.basics import known, true_condition_names
from covercount.functions.labels import FEMALE, MALE, age_label, gender_label
from covercount.functions.parsing import is_full_match
from covercount.functions.status import RESERVATION_STATUSES, SLOT_STATUSES
from covercount.operators.joins import skew_safe_join, union_by_name
from covercount.sources.schemas import SCHEMAS, id_column, require_columns
from covercount.storage.tables import VersionedTable

REQUIRED_COLUMNS = {
    "reservation_slots": tuple(SCHEMAS["reservation_slots"]),
    "reservations": ("reservation_id", "reservation_date", "party_size", "status"),
    "users": ("user_id", "age_group", "gender"),
}

_SCHEDULE_KEY = ("venue_id", "reservation_date", "reservation_time")


def quarantine_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of row IDs that failed the latest validation, with one entry per violation."""
    schema = {"source_table": "string", "row_id": "bigint", "rule": "string"}
    return VersionedTable(spark, f"{output}/invalid_rows", schema)


def validate_sources(
    tables: Mapping[str, DataFrame], quarantine: VersionedTable
) -> DataFrame:
    """Quarantine the failing rows and return ``failed_rows`` and ``total_rows`` for every rule.

    Pass the tables with their stored schemas: a missing column or wrong data type raises before
    any data is read.
    """
    for name, columns in REQUIRED_COLUMNS.items():
        require_columns(tables[name], name, columns)

    rules = _build_rules()
    rule_inputs = {
        **tables,
        "reservation_slots": _with_first_slot_id(tables["reservation_slots"]),
    }
    quarantine.replace(
        union_by_name(
            *(
                _find_rule_violations(name, rule_inputs[name], rules[name])
                for name in rules
            )
        )
    )

    row_counts = [
        tables[name]
        .agg(count("*").alias("total_rows"))
        .withColumns(
            {"source_table": lit(name), "rule": explode(lit(list(rules[name])))}
        )
        for name in rules
    ]
    return (
        union_by_name(quarantine.read(), *row_counts)
        .groupBy("source_table", "rule")
        .agg(
            count("row_id").alias("failed_rows"),
            F.max("total_rows").alias("total_rows"),
        )
    )


def _build_rules() -> dict[str, dict[str, Column]]:
    """Return the violation conditions, keyed by table and rule name."""
    capacity, remaining, status = map(
        col, ("max_capacity", "remaining_capacity", "status")
    )
    return {
        "reservation_slots": {
            "missing_schedule": ~known("reservation_date", "reservation_time"),
            "no_capacity": _is_false_or_null(capacity >= 1),
            "bad_remaining": _is_false_or_null(remaining >= 0) | (remaining > capacity),
            "bad_timestamps": _is_false_or_null(col("updated_at") >= col("created_at")),
            "unknown_status": _is_false_or_null(status.isin(*SLOT_STATUSES)),
            "repeated_slot": col("first_slot_id") < col("slot_id"),
        },
        "reservations": {
            "missing_date": ~known("reservation_date"),
            "bad_party_size": _is_false_or_null(col("party_size") >= 1),
            "unknown_status": _is_false_or_null(status.isin(*RESERVATION_STATUSES)),
        },
        "users": {
            "unknown_age": ~is_full_match(age_label(col("age_group")), "[0-9]0대"),
            "unknown_gender": ~gender_label(col("gender")).isin(MALE, FEMALE),
        },
    }


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def _with_first_slot_id(slots: DataFrame) -> DataFrame:
    """Add ``first_slot_id``, the minimum ID among slots sharing a schedule key (null if unique)."""
    duplicate_schedules = (
        slots.where(known(*_SCHEDULE_KEY))
        .groupBy(*_SCHEDULE_KEY)
        .agg(F.min("slot_id").alias("first_slot_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return skew_safe_join(slots, duplicate_schedules, _SCHEDULE_KEY)


def _find_rule_violations(
    table_name: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        lit(table_name).alias("source_table"),
        col(id_column(table_name)).alias("row_id"),
        explode(true_condition_names(rules)).alias("rule"),
    )
