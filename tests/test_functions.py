"""Tests for column expressions against exact arithmetic and Python's string handling."""

import math
import sys
from datetime import datetime
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from covercount.functions import calendar, labels, parsing
from covercount.functions.basics import median_of_sorted
from covercount.functions.rounding import round_binary, round_fraction
from covercount.functions.scores import preference_score


def evaluate(spark, function, *arguments):
    """Apply a column function to the argument lists and return one result per row."""
    column_names = [f"argument_{i}" for i in range(len(arguments))]
    df = spark.createDataFrame(pa.table(list(map(list, arguments)), names=column_names))
    return df.select(function(*map(col, column_names))).toArrow().column(0).to_pylist()


def assert_maps_to(spark, function, expected):
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_fractions_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in range(1, 81)
    ] + [(2300, 80)]
    expected = [
        math.copysign(
            math.floor(abs(Fraction(numerator, denominator)) * 10 + Fraction(1, 2)),
            numerator,
        )
        / 10
        for numerator, denominator in pairs
    ]
    assert evaluate(spark, round_fraction, *zip(*pairs)) == expected
    assert evaluate(spark, round_fraction, [1, None], [0, 1]) == [None, None]


def test_round_binary_matches_python_at_and_near_ties(spark):
    ties = [hundredths / 100 for hundredths in range(5, 20_000, 10)]
    values = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (0, tie, math.inf)
    ]
    assert evaluate(spark, round_binary, values) == [
        round(value, 1) for value in values
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=50, max_size=200))
def test_round_binary_matches_python_for_arbitrary_doubles(spark, values):
    assert evaluate(spark, round_binary, values) == [
        round(value, 1) for value in values
    ]


def test_preference_score(spark):
    occupancy = [5.0, 7.0, 9.0, -50.0, None, 100.0]
    sold_out = [0.0, 0.0, 0.0, 100.0, 0.0, 100.0]
    speed = [0.0] * 5 + [110.0]
    scores = evaluate(spark, preference_score, occupancy, sold_out, speed)
    assert scores == [0.2, 0.3, 0.5, 3.0, 0.0, 10.2]


def test_age_labels(spark):
    unchanged = ["20대", "25", "25대", "120", "1990", "5", "２０대", "Teen", ""]
    normalized = {
        "20s": "20대",
        "\t20-29\u3000": "20대",
        "100": "10대",
        "２0": "２0대",
        " a b ": "a b",
    }
    expected = {**{text: text for text in unchanged}, **normalized, None: "None"}
    assert_maps_to(spark, labels.age_label, expected)
    assert_maps_to(
        spark, labels.age_label, {label: label for label in expected.values()}
    )


def test_gender_labels(spark):
    expected = {
        **dict.fromkeys(["\tm\u3000", " Male ", "남", "남성"], "남성"),
        **dict.fromkeys(["f ", "FEMALE", "여", "여성"], "여성"),
        **{
            "weiß": "WEISS",
            "mâle": "MÂLE",
            "ｆ": "Ｆ",
            "여자": "여자",
            " ": "",
            None: "NONE",
        },
    }
    assert_maps_to(spark, labels.gender_label, expected)
    assert_maps_to(
        spark, labels.gender_label, {label: label for label in expected.values()}
    )


def test_gender_labels_ignore_jvm_default_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert_maps_to(spark, labels.gender_label, {"nonbinary": "NONBINARY"})
    finally:
        locale_class.setDefault(original_locale)


def test_whitespace_set_is_complete():
    whitespace = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(labels.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_invalid_numbers_fall_back_to_default(spark):
    invalid = [
        None,
        "",
        "abc",
        "NaN",
        "inf",
        "1e999",
        "4F",
        "4d",
        "0x10",
        "1,200",
        "４",
        ".",
    ]
    floats = {"3.7": 3.7, " .5\t": 0.5, "-4e1": -40.0, "5.": 5.0}
    assert_maps_to(
        spark, parsing.float_or_default, {**dict.fromkeys(invalid, 0.0), **floats}
    )
    integers = {" 4 ": 4, "+020": 20, "4.0": 0, str(-(2**63)): -(2**63), str(2**63): 0}
    assert_maps_to(
        spark, parsing.int_or_default, {**dict.fromkeys(invalid, 0), **integers}
    )


def test_number_parsers_accept_numeric_columns(spark):
    numbers = [3.7, -3.7, math.nan, math.inf, None]
    assert evaluate(spark, parsing.float_or_default, numbers) == [
        3.7,
        -3.7,
        0.0,
        0.0,
        0.0,
    ]
    assert evaluate(spark, parsing.int_or_default, numbers) == [3, -3, 0, 0, 0]


def test_time_of_day_parsing(spark):
    invalid = ["18:30", "18:60:00", "100:00:00", "18:30:00\n", "2023-02-30 18:30:00"]
    valid = {"25:30:00": 91800, "99:59:59": 359999, "2023-03-12 02:30:01": 9001}
    assert_maps_to(
        spark, parsing.parse_time_of_day, {**dict.fromkeys(invalid), **valid}
    )
    expected_seconds = {"838:59:59": 3020399, "-00:30:00": -1800, "09:00:00.500": 32400}
    assert_maps_to(spark, parsing.clock_seconds, expected_seconds)


def test_calendar_labels(spark):
    hour_labels = {
        32400: "09시",
        66600: "18시",
        91800: "25시",
        360000: "100시",
        None: None,
    }
    assert_maps_to(spark, calendar.hour_label, hour_labels)
    assert_maps_to(spark, calendar.weekday_label, {1: "월", 7: "일", None: None})


@pytest.mark.parametrize(
    ("end", "minutes"),
    [("02:30:00", 90), ("01:00:59.9", 0), ("00:59:00.1", 0), ("00:59:00", -1)],
)
def test_minutes_between_truncates_and_ignores_dst(spark, end, minutes):
    timestamps = [
        datetime.fromisoformat(f"2024-03-10 {time_str}")
        for time_str in ("01:00:00", end)
    ]
    elapsed = calendar.minutes_between(*map(calendar.wall_clock, timestamps))
    assert spark.range(1).select(elapsed).first()[0] == minutes


def test_median(spark):
    assert evaluate(spark, median_of_sorted, [[], [3], [1, 4], [1, 2, 9]]) == [
        None,
        3,
        2.5,
        2,
    ]
