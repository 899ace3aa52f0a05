"""Test each built-in query against its reference SQL, including on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.crosscheck import load_crosscheck_statements
from tests.comparison import assert_matches_sql

STATEMENTS = load_crosscheck_statements()
NEVER_EMPTY = {"raw_column_profile", "landing_deliveries_run"}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def compare(name, folder):
        assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_reference_statement_has_a_documented_query():
    assert STATEMENTS.keys() <= QUERIES.keys()
    assert all(query.__doc__ for query in QUERIES.values())


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize(
    "tables", ["sample_exports", "awkward_exports", "empty_exports"]
)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()
