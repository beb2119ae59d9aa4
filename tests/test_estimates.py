"""Tests that sketch-based estimates match exact results within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from covercount.analytics import estimates, queries
from covercount.quality.queries import approx_source_profile
from tests.support import run_sql, collect_sorted_tuples


def test_distinct_guests(spark, any_dir):
    exact_sql = """
        SELECT ['venue_month', 'venue', 'month', 'total'][grouping(venue_id, month) + 1],
            venue_id, month, count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(reservation_date, '%Y-%m') AS month FROM reservations)
        WHERE status = 'SUCCESS' AND user_id + venue_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (venue_id, month) HAVING count(*) > 0
    """
    expected_rows = [
        tuple(row.values()) for row in run_sql(exact_sql, any_dir).to_pylist()
    ]
    actual = {
        row[:4]: row[4]
        for row in collect_sorted_tuples(queries.approx_distinct_guests(spark, any_dir))
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in expected_rows}, rel=0.05, abs=2
    )


def test_lead_time_quantiles(spark, any_dir):
    exact_sql = """
        SELECT strftime(starts_at - to_seconds(reservation_time), '%Y-%m') AS month, channel,
            list_sort(list(date_sub('minute', r.created_at, starts_at))) AS leads
        FROM reservations r
        JOIN (
            SELECT *, reservation_date + to_seconds(reservation_time) AS starts_at
            FROM reservation_slots
        ) USING (slot_id)
        WHERE r.status = 'SUCCESS' AND r.created_at IS NOT NULL AND starts_at IS NOT NULL
        GROUP BY ALL
    """
    groups = {
        (r["month"], r["channel"]): r["leads"]
        for r in run_sql(exact_sql, any_dir).to_pylist()
    }
    actual = queries.approx_lead_time_quantiles(spark, any_dir).collect()
    assert len(actual) == len(groups)
    for month, channel, booking_count, *quantiles in actual:
        lead_times = groups[month, channel]
        assert booking_count == len(lead_times)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, lead_time in enumerate(lead_times, 1)
                if lead_time == value
            ]
            assert (
                min(abs(rank - probability * booking_count) for rank in ranks)
                <= 0.005 * booking_count + 1
            )


def assert_heavy_bookers(actual, attempt_counts):
    total = sum(attempt_counts.values())
    reported_users = {row.user_id for row in actual}
    assert reported_users >= {
        user for user, count in attempt_counts.items() if count * 2000 >= total
    }
    for row in actual:
        assert row.total_tries == total
        assert attempt_counts[row.user_id] * 2500 >= total
        assert abs(row.tries - attempt_counts[row.user_id]) <= math.ceil(total / 10000)


def test_heavy_bookers(spark, any_dir):
    exact_sql = "SELECT user_id, count(*) FROM reservations WHERE user_id IS NOT NULL GROUP BY ALL"
    attempt_counts = dict(zip(*run_sql(exact_sql, any_dir).to_pydict().values()))
    assert_heavy_bookers(
        queries.approx_heavy_bookers(spark, any_dir).collect(), attempt_counts
    )


def test_heavy_bookers_when_cardinality_exceeds_sketch_capacity(spark):
    user_id = when(col("id") % 4 == 0, -floor(sqrt("id"))).otherwise(col("id"))
    reservations_df = spark.range(600_000, numPartitions=5).select(
        user_id.alias("user_id")
    )
    attempt_counts = (
        reservations_df.toArrow().to_pandas().user_id.value_counts().to_dict()
    )
    actual = estimates.find_heavy_hitter_accounts(reservations_df).collect()
    assert len(actual) > 100
    assert_heavy_bookers(actual, attempt_counts)


def test_source_profile(spark, any_dir):
    actual = approx_source_profile(spark, any_dir).collect()
    assert len(actual) == 25
    for table, column, total_rows, null_rows, distinct_values in actual:
        values = run_sql(f"SELECT {column} FROM {table}", any_dir)[column]
        assert (total_rows, null_rows) == (len(values), values.null_count)
        assert distinct_values == pytest.approx(
            len(values.drop_null().unique()), rel=0.06
        )
