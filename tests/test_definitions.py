"""Compare each query with its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_definition
from tickwake import definitions
from tickwake.catalog import get_all_queries
from tickwake.quality.gate import InvalidDataset

QUERIES = get_all_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in definitions.names()]
CASES = [
    (name, tables)
    for name in SQL_DEFINED_QUERIES
    for tables in ("sample", "awkward", "empty")
]
# These queries must fail validation on empty tables (tested below), so there is no result to compare.
PUBLISHING_QUERIES = [
    "end_to_end_refresh",
    "published_report_refresh",
    "merged_capture_reports",
]
CASES = [
    (name, tables)
    for name, tables in CASES
    if name not in PUBLISHING_QUERIES or tables != "empty"
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently since each leaves most cores idle."""
    dataset_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_comparison(name: str, dataset: str) -> None:
        assert_matches_definition(
            QUERIES[name](spark, dataset_dirs[dataset]), name, dataset_dirs[dataset]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*SQL_DEFINED_QUERIES, "schema_migrate"})
)
def test_queries_without_sql_definition_return_no_rows_on_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", PUBLISHING_QUERIES)
def test_publishing_queries_fail_validation_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(InvalidDataset, match="empty"):
        QUERIES[name](spark, empty_dir)
