"""Compare each query with its SQL definition on realistic, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwake.queries import definitions
from ledgerwake.queries.catalog import all_queries
from tests.comparing import assert_matches_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if definitions.has_sql_definition(name)]
EXPORTS = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, data_dir: str) -> int:
        return assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["export"])
        for item in request.session.items
        if item.module is request.module and "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, export): pool.submit(compare, name, request.getfixturevalue(export))
        for name, export in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("export", EXPORTS)
def test_query_matches_its_sql_definition(comparisons, name, export):
    row_count = comparisons[name, export].result()
    assert row_count > 0 or export == "empty_dir"


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
