"""Compare query output with hand-computed results for edge cases."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwake.queries import definitions
from ledgerwake.queries.catalog import all_queries
from tests.made_up import write_export
from tests.worked_examples import EXAMPLES, Example

EXAMPLES_WITHOUT_SQL = [
    case for case in EXAMPLES if not definitions.has_sql_definition(case.query)
]
EMPTY_INPUT_ROW_COUNTS = {"single_step_job": 32, "publish_catalog_job": 16}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since a single one leaves most cores idle."""

    def run_example(example: Example, data_dir: str) -> Counter:
        result_df = all_queries()[example.query](spark, data_dir).filter(example.where)
        return Counter(
            map(tuple, result_df.selectExpr(example.columns.split() or "*").collect())
        )

    data_dirs = [
        write_export(tmp_path_factory.mktemp("case"), **case.tables)
        for case in EXAMPLES
    ]
    pool = ThreadPoolExecutor(6)
    slowest_first = reversed(list(zip(EXAMPLES, data_dirs)))
    yield {
        case.query: pool.submit(run_example, case, data_dir)
        for case, data_dir in slowest_first
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.query)
def test_query_returns_expected_rows(results, example):
    assert results[example.query].result() == Counter(example.rows)


def test_queries_without_sql_handle_empty_export(spark, empty_dir):
    def count_rows(example: Example) -> tuple[str, int]:
        return example.query, all_queries()[example.query](spark, empty_dir).count()

    with ThreadPoolExecutor() as pool:
        row_counts = dict(pool.map(count_rows, EXAMPLES_WITHOUT_SQL))
    assert {
        name: count for name, count in row_counts.items() if count
    } == EMPTY_INPUT_ROW_COUNTS
