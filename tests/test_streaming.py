"""Tests that streaming results are consistent under out-of-order events, duplicates and restarts."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from covercount.sources.extract import Extract
from covercount.streaming import booking_sessions, feeds, quick_cancellations
from covercount.streaming.jobs import JOBS
from tests.support import make_arrow_table, get_final_plan, collect_sorted_tuples


@pytest.mark.parametrize("files", [1, 8])
def test_replay_delivers_all_rows_across_micro_batches(
    spark, sample_dir, tmp_path, files
):
    source_df = Extract(spark, sample_dir).read("slot_changes")
    replay_extract = Extract(spark, str(tmp_path))
    source_df.repartition(files).write.parquet(replay_extract.path("slot_changes"))
    stream_df = feeds.replay_feed(replay_extract, "slot_changes", batches=4)
    writer = feeds.with_checkpoint(stream_df.writeStream.format("noop"), str(tmp_path))
    query = feeds.start(spark, writer)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 4 and sum(batch_sizes) == source_df.count()
    assert all(spark.conf.get(key, None) is None for key in feeds.STATE_SETTINGS)


def run_stream_batches(spark, job_name, tmp_path, batches, *columns):
    """Feed batches to a single running query and return the job's output after each one."""
    job = JOBS[job_name]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    query = job.start(
        feeds.read_feed(spark, str(landing_dir), job.feed),
        output_dir,
        every="0 seconds",
    )
    results = []
    try:
        for batch_id, changes in enumerate(batches):
            pq.write_table(
                make_arrow_table(job.feed, changes), landing_dir / "_arriving"
            )
            (landing_dir / "_arriving").rename(landing_dir / f"{batch_id}.parquet")
            while not (tmp_path / f"output/checkpoint/commits/{batch_id}").exists():
                query.processAllAvailable()
            results.append(collect_sorted_tuples(job.read(spark, output_dir), *columns))
        query.processAllAvailable()
        rows_read = sum(progress.numInputRows for progress in query.recentProgress)
        assert rows_read == sum(map(len, batches)), "a batch was read more than once"
    finally:
        query.stop()
    return results


def change(minute, **fields):
    changed_at = datetime(2025, 7, 1) + timedelta(minutes=minute)
    return {"change_id": minute, "op": "I", "changed_at": changed_at, **fields}


def test_late_change_retracts_invalidated_alert(spark, tmp_path):
    batches = [[change(minute, slot_id=1, status="SOLD_OUT")] for minute in (20, 10)]
    alerts = run_stream_batches(
        spark, "sellout_alerts", tmp_path, batches, "change_id", "alert"
    )
    assert alerts == [[(20, "sold_out")], [(10, "sold_out")]]


def test_late_booking_attempt_merges_two_sessions(spark, tmp_path):
    first, late, last = (
        change(minute, user_id=1, status=f"at {minute}") for minute in (0, 30, 60)
    )
    batches = [[first, last], [late]]
    sessions = run_stream_batches(
        spark, "booking_sessions", tmp_path, batches, "tries", "last_status"
    )
    assert sessions == [[(1, "at 0"), (1, "at 60")], [(3, "at 60")]]


def test_booking_attempt_three_days_late_reads_only_adjacent_sessions(
    spark, tmp_path, monkeypatch
):
    original_stitch = booking_sessions._stitch
    reads = []

    def stitch_spy(stored_sessions_df, batch_sessions_df):
        stored_sessions_df.sparkSession.conf.set(
            "spark.sql.maxMetadataStringLength", "1000"
        )
        reads.append(
            (
                stored_sessions_df.count(),
                "GreaterThanOrEqual(last_day," in get_final_plan(stored_sessions_df),
            )
        )
        return original_stitch(stored_sessions_df, batch_sessions_df)

    monkeypatch.setattr(booking_sessions, "_stitch", stitch_spy)
    daily_attempts = [change(day * 1440, user_id=1) for day in range(-20, 4)]
    batches = [
        [*daily_attempts, change(60, user_id=1)],
        [change(30, user_id=1)],
        [change(85, user_id=1)],
    ]
    sessions = run_stream_batches(spark, "booking_sessions", tmp_path, batches, "tries")
    assert sessions == [[(1,)] * 25, [(1,)] * 23 + [(3,)], [(1,)] * 23 + [(4,)]]
    assert reads[1:] == [(2, True), (1, True)]


def make_cancellation(minute, **fields):
    return change(minute, op="U", status="CANCELLED", **fields)


def run_quick_cancellations_with_restarts(spark, tmp_path, batches):
    """Restart the job per batch; return booking-cancellation pairs and the final state operators."""
    job = JOBS["quick_cancellations"]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for batch_id, changes in enumerate(batches):
        pq.write_table(
            make_arrow_table(job.feed, changes), landing_dir / f"{batch_id}.parquet"
        )
        query = job.start(
            feeds.read_feed(spark, str(landing_dir), job.feed), output_dir
        )
        query.awaitTermination()
    columns = ("booking_change_id", "cancel_change_id", "user_id", "seconds_held")
    return (
        collect_sorted_tuples(job.read(spark, output_dir), *columns),
        query.lastProgress.stateOperators,
    )


def test_quick_cancellations_use_one_state_store_per_partition_without_row_tracking(
    spark, tmp_path
):
    bookings = [change(minute, reservation_id=minute) for minute in range(50)]
    pairs, operators = run_quick_cancellations_with_restarts(
        spark, tmp_path, [[*bookings, make_cancellation(55, reservation_id=5)]]
    )
    assert pairs == [(5, 55, None, 3000)]
    dedup_operators = [op for op in operators if op.operatorName == "dedupe"]
    assert sorted(op.customMetrics["rocksdbGetCount"] for op in dedup_operators) == [
        1,
        50,
    ]
    assert all(op.numStateStoreInstances == op.numShufflePartitions for op in operators)
    assert all(
        spark.conf.get(key, None) is None
        for key in quick_cancellations.ROCKSDB_SETTINGS
    )


def test_quick_cancellations_emit_each_pair_once_despite_duplicates_and_nulls(
    spark, tmp_path
):
    booking = change(0, reservation_id=1, user_id=7)
    cancellation = make_cancellation(60, reservation_id=1)
    unmatched_changes = [
        change(1),
        make_cancellation(2),
        change(3, reservation_id=1, changed_at=None),
        make_cancellation(4, reservation_id=1, changed_at=None),
        change(5, reservation_id=1, op="U"),
        make_cancellation(61, reservation_id=1),
    ]
    batches = [
        [booking, booking, make_cancellation(30, reservation_id=2), *unmatched_changes],
        [],
        [cancellation, cancellation, *[change(20, reservation_id=2)] * 3],
        [
            booking,
            cancellation,
            {**booking, "reservation_id": 2},
            change(25, reservation_id=2),
        ],
    ]
    pairs, _ = run_quick_cancellations_with_restarts(spark, tmp_path, batches)
    assert pairs == [(0, 60, 7, 3600), (20, 30, None, 600), (25, 30, None, 300)]


def test_quick_cancellations_support_session_configured_state_store(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    changes = [change(0, reservation_id=1), make_cancellation(1, reservation_id=1)]
    pairs, _ = run_quick_cancellations_with_restarts(session, tmp_path, [changes])
    assert pairs == [(0, 1, None, 60)]
