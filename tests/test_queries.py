"""Compare the built-in queries with their DuckDB reference SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from hopspan.queries.catalog import all_queries
from tests.datasets import write_edge_case_dataset
from tests.support import assert_rows, rows, run_duckdb_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
QUERIES_WITH_NULLABLE_DISTANCE = ("pair_distances",)


@pytest.fixture(scope="module")
def datasets(spark, small_data, tmp_path_factory):
    return {
        "sample": small_data,
        "odd": write_edge_case_dataset(tmp_path_factory.mktemp("odd")),
        "empty": write_edge_case_dataset(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def results(spark, datasets, request):
    """Submit the queries for all selected tests to a thread pool, each in its own Spark session."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["dataset"], case["name"]): pool.submit(
            run_query, spark, case["name"], datasets[case["dataset"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def run_query(spark, name: str, data_dir: str) -> pa.Table:
    return QUERIES[name](spark.newSession(), data_dir).toArrow()


def to_spark_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(datasets, results, dataset, name):
    actual = results[dataset, name].result()
    expected = run_duckdb_sql(datasets[dataset], get_reference_sql(name))
    assert to_spark_schema_string(actual) == to_spark_schema_string(expected)
    assert_rows(actual, expected)
