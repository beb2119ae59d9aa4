"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from covercount import cli
from tests.support import collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_report_backfill_and_history(spark, awkward_dir, tmp_path, capsys):
    io_args = ["--source", awkward_dir, "--output", str(tmp_path)]
    cli.main(["report", *io_args, "--run-time", "2025-07-01 09:00"])
    cli.main(["backfill", *io_args, "--first", "2025-06-30", "--last", "2025-07-01"])
    report_file, summary, backfill_file = capsys.readouterr().out.splitlines()
    assert (report_file, backfill_file) == (
        "analysis_2025-07-01.json",
        "analysis_2025-06-30.json",
    )
    assert summary.endswith("2인 방문이에요.")

    history_path = str(tmp_path / "history")
    cli.main(
        [
            "history",
            "--reports",
            str(tmp_path),
            "--as-of",
            "2025-07-01",
            "--save",
            history_path,
        ]
    )
    assert spark.read.parquet(history_path).select("run_date").distinct().count() == 2


def test_jdbc_source_requires_credentials(tmp_path, monkeypatch):
    monkeypatch.delenv("DB_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="password"):
        cli.main(
            [
                "report",
                "--source",
                "jdbc:derby:memory:absent",
                "--output",
                str(tmp_path),
            ]
        )


def test_jdbc_source_uses_partitioning_options(tmp_path, monkeypatch):
    sources = []
    monkeypatch.setattr(
        cli, "backfill_reports", lambda source, *_: sources.append(source) or []
    )
    for env_var in ("DB_USER", "DB_PASSWORD"):
        monkeypatch.setenv(env_var, "made up for the test")
    date_args = ["--first", "2025-01-01", "--last", "2025-01-01"]
    partition_args = ["--connections", "3", "--split-by", "users=gender"]
    io_args = ["--source", "jdbc:derby:memory:absent", "--output", str(tmp_path)]
    cli.main(["backfill", *io_args, *date_args, *partition_args])
    assert (sources[0].partitions, sources[0].split_by) == (3, {"users": "gender"})
