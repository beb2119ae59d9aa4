"""Parse users' saved profiles from raw JSON messages."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    when,
    xxhash64,
)

from covercount.session import ship_package
from covercount.sources.json_text import parse_object_members
from covercount.sources.schemas import to_ddl

PROFILE_SCHEMA = {"age_group": "string", "gender": "string"}

_ENVELOPE_SCHEMA = (
    f"items array<struct<{to_ddl(PROFILE_SCHEMA)}, _seal string>>, malformed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Spark's parser limits nesting depth and number and name length. Shorter payloads cannot hit these.
_MIN_OVERSIZED_LENGTH = 1000
# Prefixes of values Spark may have reformatted: decimals, infinities, negative zero, containers.
_MAYBE_REFORMATTED_PATTERN = r'^(-?[0-9]+\.[0-9]|"-?Infinity"|0$|[\[{])'


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add the profile columns and ``is_valid``, true if the payload is exactly one JSON object.

    Non-string members are returned as JSON text, without whitespace between tokens.

    Spark's parser ignores anything after the first value, so the payload is parsed inside an array,
    between two hash-based sentinels that it cannot forge. It is a single complete value only if
    both sentinels keep their positions. The few payloads that Spark may parse incorrectly fall back
    to a Python parser.
    """
    payload_hash = xxhash64("payload").cast("string")
    sentinel = concat(lit('{"_seal":"'), payload_hash, lit('"}'))
    envelope_parts = (
        lit('{"items":['),
        sentinel,
        lit(","),
        "payload",
        lit(","),
        sentinel,
        lit("]}"),
    )
    first_item, profile, last_item = (
        get("envelope.items", index) for index in range(3)
    )
    is_valid = (
        col("envelope.malformed").isNull()
        & array_size("envelope.items").eqNullSafe(3)
        & first_item["_seal"].eqNullSafe(payload_hash)
        & last_item["_seal"].eqNullSafe(payload_hash)
        & profile.isNotNull()
    )
    profile_cols = [profile[name].alias(name) for name in PROFILE_SCHEMA]
    needs_fallback = when(
        is_valid,
        exists(array(*profile_cols), lambda x: x.rlike(_MAYBE_REFORMATTED_PATTERN)),
    )
    needs_fallback = needs_fallback.otherwise(
        length("payload") >= _MIN_OVERSIZED_LENGTH
    )

    ship_package(messages_df.sparkSession)
    fallback_udf = arrow_udf(
        _parse_payloads_exactly, f"is_valid boolean, {to_ddl(PROFILE_SCHEMA)}"
    )
    native_result = when(
        col("doubtful").isNull(), struct(is_valid.alias("is_valid"), *profile_cols)
    )
    return (
        messages_df.withColumn(
            "envelope",
            from_json(concat(*envelope_parts), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("doubtful", when(needs_fallback, make_valid_utf8("payload")))
        .withColumn("reading", native_result)
        .withColumn("reading", coalesce("reading", fallback_udf("doubtful")))
        .select(*messages_df.columns, "reading.*")
    )


def _parse_payloads_exactly(payloads: pa.Array) -> pa.Array:
    """Parse each payload in Python, returning null for null payloads."""
    is_not_null = payloads.is_valid()
    parsed_payloads = [
        parse_object_members(payload, PROFILE_SCHEMA)
        for payload in payloads.filter(is_not_null).to_pylist()
    ]
    results = pa.array(
        [
            {"is_valid": members is not None, **(members or {})}
            for members in parsed_payloads
        ],
        pa.struct(
            {"is_valid": pa.bool_(), **dict.fromkeys(PROFILE_SCHEMA, pa.string())}
        ),
    )
    indices = pc.subtract(pc.cumulative_sum(is_not_null.cast(pa.int64())), 1)
    return results.take(pc.if_else(is_not_null, indices, None))


def deduplicate_profiles(parsed_df: DataFrame) -> DataFrame:
    """Return the profile from the latest valid message for each user and ``saved_at``."""
    latest_valid = max_by(
        struct(*PROFILE_SCHEMA), when(col("is_valid"), col("message_id"))
    )
    return (
        parsed_df.groupBy("user_id", "saved_at")
        .agg(latest_valid.alias("profile"))
        .where(col("profile").isNotNull())
        .select("user_id", "saved_at", "profile.*")
    )
