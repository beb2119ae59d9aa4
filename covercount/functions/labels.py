"""Normalize free-text age groups and genders to report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    concat,
    lit,
    regexp_extract,
    upper,
    when,
)

# Canonical gender labels and the uppercase spellings that map to each.
MALE = "남성"
FEMALE = "여성"
MALE_SPELLINGS = ("M", "MALE", "남", "남성")
FEMALE_SPELLINGS = ("F", "FEMALE", "여", "여성")

# Labels for null values.
MISSING_AGE_LABEL = "None"
MISSING_GENDER_LABEL = "NONE"

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. Plain ``trim`` leaves tabs and full-width spaces."""
    return btrim(text, lit(WHITE_SPACE))


def upper_case(text: Column) -> Column:
    """Uppercase using Unicode's default rules. Plain ``upper`` depends on the system locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def age_label(raw: Column) -> Column:
    """Return a decade label if the first two adjacent digits end in 0, otherwise the trimmed text.

    Normalizes formats without binning ages: ``20s`` and ``20-29`` become ``20대``, while
    ``25`` is unchanged.
    """
    digits = regexp_extract(raw, r"\p{Nd}{2}", 0)
    decade = when(digits.endswith("0"), concat(digits, lit("대")))
    return coalesce(decade, strip_white_space(raw), lit(MISSING_AGE_LABEL))


def gender_label(raw: Column) -> Column:
    """Map known spellings to ``남성`` or ``여성``; trim and uppercase other values."""
    normalized = upper_case(strip_white_space(raw))
    return (
        when(normalized.isin(*MALE_SPELLINGS), MALE)
        .when(normalized.isin(*FEMALE_SPELLINGS), FEMALE)
        .otherwise(coalesce(normalized, lit(MISSING_GENDER_LABEL)))
    )
