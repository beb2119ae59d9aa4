"""Tests for table storage under reruns, retries and failures."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from covercount.storage import tables
from covercount.storage.replica import Replica
from covercount.storage.scratch import materialize, get_checkpoint_dir, open_workspace
from covercount.storage.tables import KeyedTable, VersionedTable
from tests.support import (
    with_failing_column,
    read_file_contents,
    make_dataframe,
    collect_sorted_tuples,
)

SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"FROM VALUES {values} AS t(key, value)")


def test_failed_replace_preserves_existing_rows_and_can_be_retried(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    table.replace(rows("(1, 'old')"))
    original_files = read_file_contents(tmp_path)
    with pytest.raises(Exception, match="simulated outage"):
        table.replace(with_failing_column(table.read(), "value"))
    assert collect_sorted_tuples(table.read()) == [(1, "old")]
    table.replace(rows("(2, 'new')"))
    assert collect_sorted_tuples(table.read()) == [(2, "new")]
    assert read_file_contents(tmp_path).items() > original_files.items()


def test_upsert_updates_inserts_and_deletes_keys_including_null(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows("(1, 'a'), (2, 'b'), (4, 'd'), (NULL, 'n')"))
    table.upsert(
        rows("(1, 'A'), (2, ''), (3, 'c'), (NULL, 'N')"), remove_if=col("value") == ""
    )
    assert collect_sorted_tuples(table.read()) == [
        (None, "N"),
        (1, "A"),
        (3, "c"),
        (4, "d"),
    ]
    assert collect_sorted_tuples(
        table.read_matching(rows("(1, ''), (2, ''), (4, '')"), "key")
    ) == [
        (1, "A"),
        (4, "d"),
    ]
    table.insert_missing(rows("(1, 'ignored'), (2, 'back')"))
    assert collect_sorted_tuples(table.read())[1:3] == [(1, "A"), (2, "back")]


def test_random_upserts_match_dict_semantics(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(tables, "REWRITE_AT_SHARE", 6)
    rng, expected = random.Random(2), {}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    for batch_size in (6, 0, 1, 3, 0, 0, 0, 4, 2, 1, 5):
        changes = {key: rng.choice("ab-") for key in rng.sample(range(8), batch_size)}
        values = "".join(f", ({key}, '{value}')" for key, value in changes.items())
        batch_df = rows(f"(-1, 'filler'){values}").where("key >= 0")
        table.upsert(batch_df, remove_if=col("value") == "-")
        expected = {
            key: value for key, value in (expected | changes).items() if value != "-"
        }
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())


def test_retried_version_supersedes_first_attempt(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows("(1, 'a')"), version=0)
    table.upsert(rows("(2, 'first')"), version=1)
    table.upsert(rows("(3, 'second')"), version=1)
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (3, "second")]
    assert collect_sorted_tuples(table.read(before=1)) == [(1, "a")]
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(rows("(4, 'unseen')"), version=0)


@pytest.mark.parametrize(("share", "full_copies"), [(0, 2), (1000, 1)])
def test_compaction_preserves_rows_and_supersedes_old_versions(
    spark, tmp_path, rows, monkeypatch, share, full_copies
):
    monkeypatch.setattr(tables, "REWRITE_AT_SHARE", share)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.replace(rows("(0, 'own'), (-1, 'doomed'), (-2, 'doomed'), (-3, 'doomed')"))
    for version in range(1, 4):
        changes_df = rows(f"({version}, 'own'), (9, 'v{version}'), ({-version}, '')")
        table.upsert(changes_df, remove_if=col("key") < 0)
    assert collect_sorted_tuples(table.read()) == [
        *((key, "own") for key in range(4)),
        (9, "v3"),
    ]
    assert len(list(tmp_path.glob("*-full"))) == full_copies
    superseded_dirs = {Path(path).name for path in table.superseded_paths()}
    active_dirs = {
        Path(file).parent.name
        for v in (3, 4)
        for file in table.read(before=v).inputFiles()
    }
    assert superseded_dirs and not superseded_dirs & active_dirs


def test_upsert_filesystem_calls_do_not_grow_with_version_count(spark, tmp_path, rows):
    def record_filesystem_calls(num_versions):
        for version in range(num_versions):
            (tmp_path / f"{num_versions}/v{version:08d}-1-full").mkdir(parents=True)
            (tmp_path / f"{num_versions}/v{version:08d}-1-full/_SUCCESS").touch()
        table = KeyedTable(spark, f"{tmp_path}/{num_versions}", SCHEMA, ["key"])
        table.replace(rows("(1, 'a')"), version=num_versions)
        table._folder._files = fs_spy = Mock(wraps=table._folder._files)
        table.upsert(
            table.read_matching(rows("(1, '')"), "key").withColumn("value", lit("b"))
        )
        assert collect_sorted_tuples(table.read()) == [(1, "b")]
        assert len(list((tmp_path / str(num_versions)).iterdir())) == num_versions + 2
        return [name for name, *_ in fs_spy.method_calls]

    assert (
        record_filesystem_calls(10_000)
        == record_filesystem_calls(100)
        == ["exists", "exists"]
    )


def test_writer_deletes_only_its_own_superseded_versions(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(rows("(0, 'x')"))
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    for key in range(1, 7):
        table.upsert(rows(f"({key}, 'x')"))
    assert {int(path.name[1:9]) for path in tmp_path.iterdir()} == {0, 4, 5, 6}
    reader = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert [reader.read(before).count() for before in (5, 6, None)] == [5, 6, 7]


def test_workspace_deletes_tables_on_free_and_on_exit(spark):
    with open_workspace(spark) as workspace:
        (first_df, row_count), second_df = workspace.store_counted(
            spark.range(3)
        ), workspace.store(spark.range(2))
        paths = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (first_df, second_df)
        ]
        workspace.free(first_df)
        assert row_count == 3 and [path.exists() for path in paths] == [False, True]
    assert not paths[1].exists()


def test_replica_ignores_stale_duplicate_and_superseded_changes(spark, tmp_path):
    def make_change(change_id, op, slot_id, hour, status=None):
        changed_at = datetime(2025, 1, 1, hour)
        return dict(
            change_id=change_id,
            op=op,
            slot_id=slot_id,
            changed_at=changed_at,
            status=status,
        )

    snapshot_row = {"status": "extracted", "updated_at": datetime(2025, 1, 1, 12)}
    replica = Replica(spark, str(tmp_path), "reservation_slots")
    replica.start_from(
        make_dataframe(
            spark,
            "reservation_slots",
            [snapshot_row, snapshot_row, snapshot_row, {"status": "undated"}],
        )
    )
    first_batch = [
        make_change(1, "U", 1, 11, "stale"),
        make_change(2, "U", 2, 12, "tie"),
        make_change(9, "D", 3, 15),
    ]
    late_batch = [
        make_change(3, "U", 3, 14, "revived"),
        make_change(4, "U", 4, 0, "any"),
        *first_batch,
    ]
    for batch in (first_batch, late_batch):
        replica.merge(make_dataframe(spark, "slot_changes", batch))
    assert collect_sorted_tuples(replica.read(), "slot_id", "status") == [
        (1, "extracted"),
        (2, "tie"),
        (4, "any"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
