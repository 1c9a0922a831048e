"""Compare every query that has an exact result with the DuckDB reference SQL of the same name."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from siltgate import queries
from tests.support import bag, run_sql


def iter_query_sql_pairs() -> Iterator[tuple[Callable, str]]:
    for module in iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            functions = vars(import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(import_module(module.name)).items():
                if name.isupper() and callable(functions.get(name.lower())):
                    yield functions[name.lower()], sql


QUERY_SQL_PAIRS = {
    query.__name__: (query, sql) for query, sql in iter_query_sql_pairs()
}


@pytest.fixture(scope="module")
def results(
    spark: SparkSession, data_dir: str, request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        df = QUERY_SQL_PAIRS[name][0](spark.newSession(), data_dir)
        return df.columns, df.collect()

    # The first streaming query would start the callback server, but startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(p["name"] for p in test_params)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(name, results, data_dir):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(data_dir, QUERY_SQL_PAIRS[name][1])

    assert columns == expected_columns
    assert bag(rows) == bag(expected_rows)
