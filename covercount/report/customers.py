"""Age and gender distributions of registered users.

Shares are rounded per raw value before being summed by normalized label, so published ratios may
not total 100. This also means text is normalized once per distinct value rather than once per user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from covercount.functions.basics import sums
from covercount.functions.labels import age_label, gender_label
from covercount.functions.rounding import tenths
from covercount.functions.status import collate_case_insensitive
from covercount.operators.joins import with_total

ATTRIBUTES = ("age_group", "gender")


def clean_users(users: DataFrame) -> DataFrame:
    """Normalize each user's free-text age group and gender to the report's labels."""
    return users.select(
        "user_id",
        age_label(col("age_group")).alias("age_group"),
        gender_label(col("gender")).alias("gender"),
    )


def count_raw_labels(
    users: DataFrame,
    group_cols: Sequence[str] = (),
    ignore_case: bool = False,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Compute ``user_count`` per ``attribute`` and raw ``spelling``, including null, in one scan.

    With ``ignore_case``, values that match under the case-insensitive collation are counted
    together under their minimum value.
    """
    raw_counts = (
        users.unpivot(list(group_cols), list(attributes), "attribute", "spelling")
        .groupBy(*group_cols, "attribute", "spelling")
        .agg(count("*").alias("user_count"))
    )
    if not ignore_case:
        return raw_counts
    return (
        raw_counts.groupBy(
            *group_cols,
            "attribute",
            collate_case_insensitive(col("spelling")).alias("folded"),
        )
        .agg(F.min("spelling").alias("spelling"), *sums("user_count"))
        .drop("folded")
    )


def compute_raw_label_shares(
    raw_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each raw value's ``label``, the ``all_users`` total and its share in ``tenths`` of a percent."""
    raw_value = col("spelling")
    is_age = col("attribute") == "age_group"
    return with_total(
        raw_counts, "user_count", "all_users", [*group_cols, "attribute"]
    ).withColumns(
        {
            "label": when(is_age, age_label(raw_value)).otherwise(
                gender_label(raw_value)
            ),
            "tenths": tenths(col("user_count") * 100, col("all_users")),
        }
    )


def compute_label_shares(
    raw_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the published ``ratio`` per ``attribute`` and ``label``."""
    return (
        compute_raw_label_shares(raw_counts, group_cols)
        .groupBy(*group_cols, "attribute", "label")
        .agg((F.sum("tenths") / 10.0).alias("ratio"))
    )


def compute_distribution(users: DataFrame, attribute: str) -> DataFrame:
    """Compute the percentage of users per label for ``age_group`` or ``gender``."""
    shares = compute_label_shares(count_raw_labels(users, attributes=[attribute]))
    return shares.select(col("label").alias(attribute), "ratio")
