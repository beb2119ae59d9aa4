"""Tests for report metrics on small tables with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from covercount.report import demand, visitors
from tests.support import make_dataframe, collect_sorted_tuples

OPENED_AT = datetime(2023, 12, 25, 9, 0, 30)
RUN_TIME = datetime(2024, 3, 10, 2, 30, 5, 123)


def slot(day, hour, capacity, remaining, status, seconds_to_update):
    return {
        "reservation_date": day and date(2024, 1, day),
        "reservation_time": hour and int(hour * 3600),
        "max_capacity": capacity,
        "remaining_capacity": remaining,
        "status": status,
        "created_at": OPENED_AT,
        "updated_at": (
            None
            if seconds_to_update is None
            else OPENED_AT + timedelta(seconds=seconds_to_update)
        ),
    }


def make_booking(iso_date, party_size, status="SUCCESS"):
    return {
        "reservation_date": date.fromisoformat(iso_date),
        "party_size": party_size,
        "status": status,
    }


SLOTS = [
    slot(1, 12, 10, 0, "SOLD_OUT", 3240),
    slot(2, 12, 10, 5, "AVAILABLE", 600),
    slot(1, 18, 8, 0, "SOLD_OUT", 36000),
    slot(7, 18, 0, 0, "SOLD_OUT", None),
    slot(7, 18.5, 4, 0, "SOLD_OUT", -3240),
    slot(3, 19, 0, 0, "AVAILABLE", 0),
    slot(4, 20, 80, 57, "AVAILABLE", 0),
    slot(5, 21, 4, 6, "AVAILABLE", 0),
    slot(6, 22, 100, 93, None, 0),
    slot(None, None, 4, -1, "SOLD_OUT", 59),
]
BOOKINGS = [
    make_booking("2023-12-31", 2),
    make_booking("2024-01-01", 2),
    make_booking("2024-01-15", 4),
    make_booking("2024-01-31", 1),
    make_booking("2024-02-10", 6, "CANCELLED"),
    make_booking("2024-03-01", None),
    make_booking("2024-03-02", 8, None),
    make_booking("2024-04-01", 5, "succéss"),
    make_booking("2024-05-01", 5, "SUCCESS "),
]
AGES = [
    "20대",
    "20s",
    " 20-29 ",
    *["30대"] * 3,
    "25",
    "25대",
    "100",
    None,
    "60대 이상",
    "teen",
]
GENDERS = [
    "F",
    "female",
    "여",
    "여성",
    "M",
    " Male ",
    "남",
    "남성",
    "x",
    None,
    "f",
    "M",
]


def test_null_and_zero_party_sizes_are_grouped_separately(spark):
    bookings = make_dataframe(
        spark, "reservations", [make_booking("2024-01-01", size) for size in (None, 0)]
    )
    assert collect_sorted_tuples(
        visitors.compute_party_size_distribution(bookings)
    ) == [(1, 0, 1, 50.0), (2, 0, 1, 50.0)]


def test_avg_occupancy_rounds_half_up_with_repeating_decimals(spark):
    booked_by_capacity = {3: 1, 6: 2, 9: 3, 100: 1}
    slots = [
        slot(1, 18, capacity, capacity - booked_by_capacity[capacity], "AVAILABLE", 0)
        for capacity in booked_by_capacity
    ]
    assert (
        demand.compute_demand(make_dataframe(spark, "reservation_slots", slots))
        .first()
        .avg_occupancy
        == 25.3
    )
