"""Tests that skew-safe operators match native window functions and brute-force joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, lag, last, lit, rank, struct

from covercount.operators import joins, ordered
from covercount.operators.asof import join_latest, join_next
from covercount.operators.joins import skew_safe_join, with_total
from covercount.operators.ordered import OrderedGroups
from covercount.operators.ranking import histogram, percentile, with_rank
from covercount.operators.series import fill_gaps
from tests.support import get_final_plan, collect_sorted_tuples


def make_skewed_rows(spark, num_rows, seed=0):
    """Build a skewed DataFrame where a third of the rows have key 0 and a third have a null key.

    The ``time`` column includes ties and nulls.
    """
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        f"CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN pmod(hash(id, {seed}), 50) END AS key",
        f"nullif(pmod(hash(id, {seed + 1}), 6), 0) AS time",
        f"if(pmod(hash(id, {seed + 2}), 100) = 0, pmod(hash(id), 1000) - 500, NULL) AS rare",
    )


def test_scans_match_native_windows(spark):
    df = make_skewed_rows(spark, 3000)
    scanned = OrderedGroups.of(df, ["key"], ["time", "id"]).scan(
        total=ordered.running_sum("rare"),
        lowest=ordered.min_following("rare"),
        last=ordered.last_non_null("rare"),
        before=ordered.previous(struct("id", "rare")),
        after=ordered.following("rare"),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        F.sum("rare").over(window),
        F.min("rare").over(following_window),
        last("rare", ignorenulls=True).over(window),
        lag(struct("id", "rare")).over(window),
        first("rare", ignorenulls=True).over(following_window),
    )
    assert collect_sorted_tuples(scanned.rows) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    ("draws", "size"), [(ordered.MIN_DRAWS, 3000), (ordered.MAX_SAMPLES, 90_000)]
)
def test_chained_scan_uses_upstream_columns_and_filters(
    spark, monkeypatch, draws, size
):
    monkeypatch.setattr(ordered, "MIN_DRAWS", draws)
    df = make_skewed_rows(spark, size)
    scanned = (
        OrderedGroups.of(df, ["key"], ["id"])
        .scan(earlier=ordered.previous("id"))
        .where(col("time") > 2)
        .scan(total=ordered.running_sum("earlier"))
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = (
        df.withColumn("earlier", lag("id").over(window))
        .where("time > 2")
        .withColumn("total", F.sum("earlier").over(window))
    )
    assert collect_sorted_tuples(scanned.rows) == collect_sorted_tuples(expected_df)


def test_hot_key_is_split_when_all_times_are_equal(spark):
    df = make_skewed_rows(spark, 30_000).withColumn("time", lit(1))
    bucket_sizes_df = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        ._rows.groupBy("key", "_piece")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 6


@pytest.mark.parametrize("key", ["key", "nullif(id % 1000, 1)"], ids=["hot", "even"])
def test_ordered_groups_lookup_matches_left_join(spark, as_if_large, key):
    df = make_skewed_rows(spark, 3000).withColumn("key", expr(key).cast("int"))
    lookup_rows = [
        (0, "hot"),
        (0, "again"),
        (7, None),
        (7, "again"),
        (None, "no key"),
        (-5, "unused"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, fact string")
    scanned = OrderedGroups.of(df, ["key"], ["time", "id"]).scan(
        total=ordered.running_sum("id")
    )
    assert collect_sorted_tuples(scanned.rows_with(lookup_df)) == collect_sorted_tuples(
        scanned.rows.join(lookup_df, "key", "left")
    )


def test_scan_uses_native_window_without_hot_keys(spark):
    df = spark.range(20_000).selectExpr("id", "id % 5000 AS key")
    plan = get_final_plan(
        OrderedGroups.of(df, ["key"], ["id"]).scan(x=ordered.previous("id")).rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_as_of_joins_match_brute_force(spark):
    df, events_df = (
        make_skewed_rows(spark, size, seed).drop("rare")
        for size, seed in ((600, 0), (400, 5))
    )
    valid_events = events_df.dropna().collect()
    expected_latest, expected_next = {}, {}
    for row in df.collect():
        candidates = sorted(
            (e.time, e.id)
            for e in valid_events
            if e.key == row.key and row.time is not None
        )
        expected_latest[row.id] = next(
            (event_id for time, event_id in reversed(candidates) if time <= row.time),
            None,
        )
        expected_next[row.id] = next(
            (event_id for time, event_id in candidates if time > row.time), None
        )
    for join_fn, expected in (
        (join_latest, expected_latest),
        (join_next, expected_next),
    ):
        assert (
            dict(
                collect_sorted_tuples(
                    join_fn(df, events_df, "key", "time", "id"), "id", "match.id"
                )
            )
            == expected
        )


def test_ranks_and_totals_match_native_windows(spark):
    df = make_skewed_rows(spark, 900).fillna(0, "time")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        rank().over(window.orderBy(desc("time"))),
        F.sum("id").over(window),
        lit(sum(range(900))),
    )
    actual_df = with_total(with_rank(df, ["key"], "time"), "id", "in_group", ["key"])
    assert collect_sorted_tuples(
        with_total(actual_df, "id", "overall")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    ("size", "expected"), [(1, (1, 1, 1)), (10, (1, 5, 9)), (11, (2, 6, 10))]
)
def test_percentiles_are_never_interpolated(spark, size, expected):
    histogram_df = histogram(spark.range(1, size + 1), [], "id")
    assert (
        histogram_df.agg(
            *(percentile("id", percent) for percent in (10, 50, 90))
        ).first()
        == expected
    )


def test_gaps_are_filled_between_the_first_and_last_period(spark):
    totals_df = spark.sql(
        "FROM VALUES (1, -1, 5), (1, 2, 7), (2, 9, 1) AS t(key, day, visitors)"
    )
    expected = [(1, -1, 5), (1, 0, 0), (1, 1, 0), (1, 2, 7), (2, 9, 1)]
    assert collect_sorted_tuples(fill_gaps(totals_df, ["key"], "day")) == expected


def test_skew_safe_join_enables_aqe_skew_handling_against_aggregate(spark, as_if_large):
    df = make_skewed_rows(spark, 60_000)
    totals_df = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(totals_df, "key", "left"))
    assert "skew=true" in get_final_plan(skew_safe_join(df, totals_df, ["key"]))


def test_ids_are_broadcast_only_within_threshold(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 10)
    for count, is_broadcast in ((10, True), (11, False)):
        ids_df = joins.broadcast_if_small(spark.range(count))
        joined_df = skew_safe_join(spark.range(100), ids_df, ["id"], "left_semi")
        assert ("Broadcast" in get_final_plan(joined_df)) == is_broadcast
        assert joined_df.count() == count
