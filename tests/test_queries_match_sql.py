"""Tests that each query with an exact SQL equivalent matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from covercount.cli import discover_queries
from covercount.plain_sql import has_plain_sql
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_plain_sql(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, extract):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[extract]), name, data_dirs[extract]
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(request, comparisons, name, extract):
    comparisons[request.node].result()
