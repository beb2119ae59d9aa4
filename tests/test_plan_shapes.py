"""Tests for physical plan properties that determine how jobs scale on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from covercount.analytics import seating
from covercount.cli import discover_queries
from covercount.plans.mart import enrich_bookings
from covercount.quality.consistency import find_referential_violations
from covercount.sources.extract import Extract, read_tables
from covercount.storage.tables import KeyedTable
from tests.support import assert_matches_sql, get_final_plan, write_extract

QUERIES = discover_queries()


def get_scanned_columns(plan):
    return sorted(re.findall(r"FileScan parquet (\S+)", re.sub(r"#\d+L?", "", plan)))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("age_distribution", 1),
        ("category_share", 3),
        ("demand_cube", 1),
        ("venue_monthly_growth", 1),
        ("rolling_visitors", 1),
        ("approx_distinct_guests", 1),
        ("approx_heavy_bookers", 1),
    ],
)
def test_totals_and_subtotals_scan_each_table_once(spark, sample_dir, name, tables):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert len(get_scanned_columns(plan)) == tables
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["slot_scores", "slot_calendar_keys", "clean_users", "safe_numeric"]
)
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, name):
    assert not re.search(
        "Exchange|Python", get_final_plan(QUERIES[name](spark, awkward_dir))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_final_plan(QUERIES["venue_best_times"](spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_joins_split_partitions_skewed_by_slot_id(spark, sample_dir, as_if_large):
    reservations, slots, users, venues = read_tables(
        spark, sample_dir, "reservations", "reservation_slots", "users", "venues"
    )
    skewed_slot_id = when(F.hash("reservation_id") % 3 == 0, 1).otherwise(
        col("slot_id")
    )
    skewed_df = reservations.repartition(8).withColumn("slot_id", skewed_slot_id)
    assert "skew=true" in get_final_plan(seating.visits(skewed_df, slots, venues))
    assert "skew=true" in get_final_plan(
        find_referential_violations(skewed_df, slots, users, venues)
    )


@pytest.mark.parametrize("guests", [3, 600], ids=["hot", "even"])
def test_mart_shuffles_bookings_once_per_join_key(spark, tmp_path, as_if_large, guests):
    bookings = [
        {
            "user_id": i % guests or None,
            "slot_id": i % 4 or None,
            "venue_id": i % 5 or None,
            "reservation_date": date(2025, 1, i % 7) if i % 7 else None,
            "status": "SUCCESS" if i % 11 else None,
        }
        for i in range(600)
    ]
    data_dir = write_extract(
        tmp_path,
        reservations=bookings,
        users=[{"age_group": "20s"}],
        reservation_slots=[{"reservation_time": 64800}, {}],
        venues=[{"region": "north"}, {}],
        holidays=[{"holiday_date": date(2025, 1, 2)}] * 2,
    )
    enriched_df = enrich_bookings(Extract(spark, data_dir))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+).*\n(.*)", get_final_plan(enriched_df)
    )
    booking_shuffles = [
        (key, child_node) for key, child_node in shuffles if "party_size" in child_node
    ]
    assert [key for key, _ in booking_shuffles] == ["venue_id", "slot_id", "user_id"]
    assert not any("region" in child_node for _, child_node in booking_shuffles)
    assert_matches_sql(enriched_df, "booking_mart", data_dir)


def test_rows_outside_upsert_key_range_bypass_join(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.replace(spark.range(1000))
    table.upsert(spark.range(990, 1010))
    first_branch = get_final_plan(table.read()).split("Union")[1].split("FileScan")[0]
    assert "Join" not in first_branch and table.read().count() == 1010
