"""Parse slots from the tab-separated dumps exported by venues' legacy booking tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, regexp_replace, size, split, when

from covercount.functions import parsing

NULL_MARKER = "\\N"

# The parser for each tab-separated field, in the order the fields appear in a line.
FIELD_PARSERS = {
    "reservation_date": parsing.parse_date,
    "reservation_time": parsing.parse_time_of_day,
    "max_capacity": parsing.parse_integer,
    "remaining_capacity": parsing.parse_integer,
    "status": lambda text: text,
    "created_at": parsing.parse_timestamp,
    "updated_at": parsing.parse_timestamp,
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add typed columns and ``reject_reason``: ``field_count``, the first invalid field, or null.

    The dumps have no quoting or escaping, which rules out Spark's CSV reader. Nothing is trimmed
    except one trailing carriage return.
    """
    split_fields = split(regexp_replace("raw_line", r"\r\z", ""), "\t")
    raw_fields = {
        name: get("pieces", index) for index, name in enumerate(FIELD_PARSERS)
    }
    parsed_fields = {
        name: when(text != NULL_MARKER, FIELD_PARSERS[name](text))
        for name, text in raw_fields.items()
    }
    reject_reason = when(~size("pieces").eqNullSafe(len(FIELD_PARSERS)), "field_count")
    for name, text in raw_fields.items():
        reject_reason = reject_reason.when(
            col(name).isNull() & (text != NULL_MARKER), name
        )
    parsed_df = lines_df.withColumn("pieces", split_fields).withColumns(parsed_fields)
    return parsed_df.withColumn("reject_reason", reject_reason).drop("pieces")


def parse_capacities_leniently(lines_df: DataFrame) -> DataFrame:
    """Parse both capacity fields of every line as numbers, defaulting to 0 on failure.

    This is far more lenient than the load and shows what could be recovered from rejected lines.
    """
    indices = {
        name: index
        for index, name in enumerate(FIELD_PARSERS)
        if name.endswith("capacity")
    }
    split_fields = split("raw_line", "\t")
    capacities_df = lines_df.select(
        "line_id", *(get(split_fields, indices[name]).alias(name) for name in indices)
    )
    return capacities_df.unpivot(
        "line_id", list(indices), "field", "raw_value"
    ).withColumns(
        {
            "as_float": parsing.float_or_default(col("raw_value")),
            "as_int": parsing.int_or_default(col("raw_value")),
        }
    )
