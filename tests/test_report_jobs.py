"""Tests for publishing, rerunning, backfilling and reading dated reports."""

import json
from datetime import date, datetime

import pytest
from covercount.plans.venue_reports import publish_venue_reports
from covercount.sources.extract import Extract
from tests.support import collect_sorted_tuples

JULY_FIRST = datetime(2025, 7, 1)


def with_users(extract, transform):
    """Return an extract that applies ``transform`` to the users table on read."""

    class TransformedExtract(Extract):
        def read(self, table, status=None):
            df = extract.read(table, status)
            return transform(df) if table == "users" else df

    return TransformedExtract(extract.spark, extract.folder)


@pytest.fixture
def source(spark, awkward_dir):
    return Extract(spark, awkward_dir)


def test_venue_reports_write_one_json_line_per_venue_and_overwrite_on_rerun(
    source, tmp_path
):
    for hour in (0, 6):
        table = publish_venue_reports(
            source, str(tmp_path), JULY_FIRST.replace(hour=hour)
        )
    lines = source.spark.read.text(table.read().inputFiles()).collect()
    documents = [json.loads(line.value) for line in lines]
    venue_ids = collect_sorted_tuples(source.read("venues"), "venue_id")
    assert sorted((document["venue_id"],) for document in documents) == venue_ids
    assert {document["generated_at"] for document in documents} == {
        "2025-07-01 06:00:00"
    }
