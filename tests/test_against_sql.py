"""Test that every query with a reference SQL statement matches it exactly on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from strikesieve.catalog import QUERIES
from tests.comparing import STATEMENTS, assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the comparisons selected for this session concurrently, since small queries spend most of their time waiting."""
    input_dir = request.getfixturevalue(request.param)
    test_items = (
        item
        for item in request.session.items
        if item.originalname == "test_matches_its_sql"
    )
    selected_names = {item.callspec.params["name"] for item in test_items}

    def compare(name: str) -> None:
        assert_same_table(
            QUERIES[name](spark, input_dir), run_sql(input_dir, STATEMENTS[name])
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_its_sql(comparisons, name):
    comparisons[name].result()
