"""Tests for load and merge jobs, covering quarantined records and idempotent reruns."""

import json
import random
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from covercount.analytics.queries import visitors_by_age_at_booking
from covercount.plans import queries
from covercount.plans.erasure import UnerasedVersionsError, write_erased_tables
from covercount.plans.mart import publish_mart
from covercount.plans.profiles import ProfileHistory
from covercount.plans.reservation_tables import merge_reservations, publish_successful
from covercount.plans.slot_dumps import SlotDumpTables
from covercount.plans.visitor_ledger import restate_monthly_visitors
from covercount.quality.validation import (
    REQUIRED_COLUMNS,
    quarantine_table,
    validate_sources,
)
from covercount.report.visitors import monthly_visitors
from covercount.sources.extract import EXTRACTED_AT, Extract, read_table, read_tables
from covercount.sources.json_text import parse_object_members
from covercount.sources.profile_messages import parse_messages
from covercount.sources.schemas import SchemaError
from covercount.storage.replica import Replica
from covercount.storage.tables import VersionedTable
from tests.support import (
    assert_matches_sql,
    with_failing_column,
    make_dataframe,
    collect_sorted_tuples,
    write_extract,
)


def test_slot_dump_load_parses_or_quarantines_lines_idempotently(spark, tmp_path):
    # Synthetic lines: a valid row, a header, an invalid date, an invalid integer and a null.
    valid_line = '2023-05-07\t25:30:00\t+8\t\\N\t"OPEN\t2023-03-12 02:30:00\t\\N\r'
    header = "\t".join("abcdefg")
    raw_lines = [
        valid_line,
        header,
        valid_line.replace("05-07", "02-29"),
        valid_line.replace("+8", "8.0"),
        None,
    ]
    lines_df = make_dataframe(
        spark,
        "slot_dump_lines",
        [{"venue_id": 1, "raw_line": line} for line in raw_lines],
    )
    dumps = SlotDumpTables(spark, str(tmp_path))
    for _ in range(2):
        dumps.load(lines_df)
    assert collect_sorted_tuples(dumps.slots.read()) == [
        (
            1,
            1,
            date(2023, 5, 7),
            91800,
            8,
            None,
            '"OPEN',
            datetime(2023, 3, 12, 2, 30),
            None,
        )
    ]
    assert collect_sorted_tuples(
        dumps.quarantine.read(), "line_id", "raw_line", "reject_reason"
    ) == [
        (2, raw_lines[1], "reservation_date"),
        (3, raw_lines[2], "reservation_date"),
        (4, raw_lines[3], "max_capacity"),
        (5, None, "field_count"),
    ]


def test_payload_is_valid_iff_it_is_a_single_json_object(spark):
    # Synthetic payloads: handwritten edge cases and random mutations of a valid payload.
    valid_payload = '{"age_group": "20\\ub300", "client": {"tags": [1.5, null, "a\\"b"]}, "gender": "F"}'
    payloads = [
        valid_payload,
        " {} ",
        "{}]}",
        "{},{}",
        '{},{"_seal":"1"}]}',
        '{"a":NaN}',
        '{"a":1,}',
        "1",
    ]
    payloads += [
        '{"a":1,"a":2}',
        '{"malformed":"x","_seal":[]}',
        '""',
        '"{}"',
        "[]",
        "[{}]",
    ]
    rng = random.Random(1)
    for _ in range(3000):
        start = rng.randrange(len(valid_payload) + 1)
        noise = "".join(rng.choices("{}[]\",:\\ \t0e-'", k=rng.randrange(3)))
        payloads.append(
            valid_payload[:start] + noise + valid_payload[start + rng.randrange(3) :]
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    parsed_df = parse_messages(
        make_dataframe(spark, "profile_updates", [{"payload": p} for p in payloads])
    )
    results = parsed_df.select("payload", "is_valid").collect()
    assert [
        payload for payload, is_valid in results if is_valid != is_json_object(payload)
    ] == []
    assert [
        p
        for p in payloads
        if (parse_object_members(p, []) is not None) != is_json_object(p)
    ] == []


def test_profile_queries_preserve_edge_case_payload_values(spark, tmp_path):
    # Synthetic payloads that break parsers that enforce size limits or normalize numeric literals.
    numeric_literals = [
        "1e999",
        "12345678901234567890.5",
        "2e1",
        "20.50",
        "-0",
        "[1e2,{}]",
    ]
    oversized_members = [
        f'"x":{"[" * 50_000}{"]" * 50_000}',
        f'"x":{"9" * 1200}',
        f'"{"n" * 60_000}":1',
    ]
    age_by_payload = {
        f'{{"age_group": {literal}}}': literal for literal in numeric_literals
    }
    age_by_payload |= {
        f'{{{member},"age_group":"40\\ub300"}}': "40대" for member in oversized_members
    }
    invalid_payloads = [
        '{}],"items":[{"age_group":"30대"}',
        f'{{{oversized_members[0]},"age_group":"30대",}}',
    ]
    user_payloads = list(enumerate([*age_by_payload, *invalid_payloads]))
    booking = {"status": "SUCCESS", "party_size": 1, "created_at": EXTRACTED_AT}
    data_dir = write_extract(
        tmp_path,
        profile_updates=[
            {"user_id": u, "saved_at": EXTRACTED_AT, "payload": p}
            for u, p in user_payloads
        ],
        reservations=[{"user_id": user_id, **booking} for user_id, _ in user_payloads],
    )
    history_df = queries.profile_history(spark, data_dir)
    assert collect_sorted_tuples(history_df, "user_id", "age_group") == list(
        enumerate(age_by_payload.values())
    )
    visitors_by_age = dict(
        collect_sorted_tuples(
            visitors_by_age_at_booking(spark, data_dir), "age_group", "visitors"
        )
    )
    assert visitors_by_age == {
        **dict.fromkeys({*numeric_literals, "20대"} - {"20.50"}, 1),
        "40대": 3,
        "None": 2,
    }


def test_incremental_load_rewrites_only_users_with_new_messages(spark, tmp_path):
    def make_messages(*rows):
        columns = "message_id", "user_id", "saved_at", "payload"
        rows = [
            (*ids, datetime(2025, 1, day), f'{{"gender":"{gender}"}}')
            for *ids, day, gender in rows
        ]
        return make_dataframe(
            spark, "profile_updates", [dict(zip(columns, row)) for row in rows]
        )

    profiles = ProfileHistory(spark, str(tmp_path))
    profiles.load(make_messages((1, 1, 1, "F"), (2, 1, 2, "M"), (3, 2, 1, "M")))
    profiles.load(make_messages((3, 2, 1, "M"), (4, 1, 2, "F")))
    assert collect_sorted_tuples(
        profiles.history.read(), "user_id", "gender", "valid_to"
    ) == [
        (1, "F", None),
        (2, "M", None),
    ]
    (second_load_dir,) = tmp_path.glob("profile_history/*-after0")
    assert {
        user_id
        for (user_id,) in collect_sorted_tuples(
            spark.read.parquet(str(second_load_dir)), "user_id"
        )
    } == {1}


def test_profile_history_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    messages = read_table(spark, awkward_dir, "profile_updates")
    profiles = ProfileHistory(spark, str(tmp_path))
    for batch_filter in ("message_id % 3 > 0", "message_id % 3 < 2"):
        profiles.load(messages.where(batch_filter))
    assert_matches_sql(profiles.history.read(), "profile_history", awkward_dir)
    invalid_df = (
        parse_messages(messages)
        .where("NOT is_valid")
        .select(messages.columns)
        .distinct()
    )
    assert (
        collect_sorted_tuples(profiles.quarantine.read())
        == collect_sorted_tuples(invalid_df)
        != []
    )


def test_failed_merge_preserves_table_and_retries_are_idempotent(
    spark, awkward_dir, tmp_path
):
    reservations, changes = read_tables(
        spark, awkward_dir, "reservations", "reservation_changes"
    )
    with pytest.raises(Exception, match="simulated outage"):
        merge_reservations(
            reservations, with_failing_column(changes, "status"), str(tmp_path)
        )
    replica = Replica(spark, f"{tmp_path}/reservations", "reservations")
    assert collect_sorted_tuples(replica.read()) == collect_sorted_tuples(reservations)
    for _ in range(2):
        merged_df = queries.reservations_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, "reservations_upsert", awkward_dir)


def test_incremental_restatement_with_replay_matches_single_batch(
    spark, awkward_dir, tmp_path
):
    reservations, changes = read_tables(
        spark, awkward_dir, "reservations", "reservation_changes"
    )
    is_first_batch = col("changed_at").cast("date") <= date(2025, 7, 1)
    for batch_filter in (is_first_batch, ~is_first_batch, is_first_batch):
        ledger = restate_monthly_visitors(
            reservations, EXTRACTED_AT, changes.where(batch_filter), str(tmp_path)
        )
    assert_matches_sql(
        ledger.restatements.read(), "monthly_visitors_restatement", awkward_dir
    )
    latest_totals = {
        month: total
        for _, month, _, total in collect_sorted_tuples(ledger.restatements.read())
    }
    assert latest_totals.items() <= dict(collect_sorted_tuples(ledger.totals())).items()


def test_successful_reservations_are_partitioned_by_month_and_overwritten(
    spark, tmp_path
):
    for days in ([date(2024, 1, 5)], [date(2024, 2, 5), None]):
        rows = [{"reservation_date": day, "status": "SUCCESS"} for day in days]
        table = publish_successful(
            make_dataframe(spark, "reservations", rows), str(tmp_path)
        )
    assert collect_sorted_tuples(table.read(), "month") == [(None,), ("2024-02",)]
    assert any("/month=2024-02/" in file for file in table.read().inputFiles())


def test_mart_is_replaced_only_on_success(spark, awkward_dir, empty_dir, tmp_path):
    def read_with_failure(table):
        df = read_table(spark, awkward_dir, table)
        return with_failing_column(df, "region") if table == "venues" else df

    mart = publish_mart(Extract(spark, awkward_dir), str(tmp_path))
    with pytest.raises(Exception, match="simulated outage"):
        publish_mart(
            SimpleNamespace(spark=spark, read=read_with_failure), str(tmp_path)
        )
    stored_mart = VersionedTable(spark, mart.path, mart.schema)
    assert_matches_sql(stored_mart.read(), "booking_mart", awkward_dir)
    publish_mart(Extract(spark, empty_dir), str(tmp_path))
    assert stored_mart.read().count() == 0


def test_erasure_retry_leaves_no_deleted_user_ids_on_disk(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = Extract(spark, awkward_dir)
    original_write = VersionedTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("simulated outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(VersionedTable, "_write", write_then_fail)
        write_erased_tables(source, str(tmp_path), EXTRACTED_AT)
    stored_df = write_erased_tables(source, str(tmp_path), EXTRACTED_AT)[
        "reservations"
    ].read()
    original_df = source.read("reservations")
    all_versions_df = spark.read.parquet(f"{tmp_path}/reservations/*")
    assert collect_sorted_tuples(monthly_visitors(stored_df)) == collect_sorted_tuples(
        monthly_visitors(original_df)
    )
    orphan_counts = (
        df.where("user_id IS NOT NULL")
        .join(source.read("users"), "user_id", "left_anti")
        .count()
        for df in (original_df, all_versions_df)
    )
    assert next(orphan_counts) > 0 == next(orphan_counts)


def test_erasure_error_lists_unerased_versions(spark, tmp_path):
    bookings = [{"user_id": 1, "request_note": "made-up note"}]
    before_dir = write_extract(tmp_path / "before", users=[{}], reservations=bookings)
    after_dir = write_extract(tmp_path / "after", reservations=bookings)
    write_erased_tables(Extract(spark, before_dir), f"{tmp_path}/out", EXTRACTED_AT)
    with pytest.raises(UnerasedVersionsError) as exc_info:
        write_erased_tables(Extract(spark, after_dir), f"{tmp_path}/out", EXTRACTED_AT)
    assert exc_info.value.paths == [f"{tmp_path}/out/reservations/v00000000-1-full"]


def test_validation_quarantines_each_rule_violation(spark, tmp_path):
    tables = {name: make_dataframe(spark, name) for name in REQUIRED_COLUMNS}
    tables["users"] = make_dataframe(
        spark, "users", [{"age_group": "20s", "gender": "f"}, {"gender": "x"}]
    )
    quarantine = quarantine_table(spark, str(tmp_path))
    counts_df = validate_sources(tables, quarantine)
    expected_violations = [("users", 2, "unknown_age"), ("users", 2, "unknown_gender")]
    assert collect_sorted_tuples(quarantine.read()) == expected_violations
    assert (
        collect_sorted_tuples(counts_df, "failed_rows", "total_rows")
        == [(0, 0)] * 9 + [(1, 2)] * 2
    )


def test_validation_fails_fast_on_schema_mismatch(spark, tmp_path):
    tables = {name: make_dataframe(spark, name) for name in REQUIRED_COLUMNS}
    tables["users"] = tables["users"].drop("gender").withColumn("age_group", lit(20))
    with pytest.raises(
        SchemaError, match="age_group should be string but is int.*gender.*missing"
    ):
        validate_sources(tables, quarantine_table(spark, str(tmp_path)))
    assert not list(tmp_path.iterdir())
