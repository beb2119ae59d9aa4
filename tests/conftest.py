"""Shared pytest fixtures for the Spark session and test extracts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from covercount.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        "covercount-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(data_dir) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic extract with 40 venues."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a realistic extract with 400 venues."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small edge-case extract with nulls, ties, hot keys and extreme values."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create an extract with empty tables."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty extracts."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Simulate cluster-scale plans by disabling auto-broadcast and lowering skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
