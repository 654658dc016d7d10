"""Tests that every exact query matches its reference SQL on both typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.datasets import make_tables_without_valid_centroids, write_dataset
from tests.exact_queries import EXACT_QUERIES
from tests.support import (
    CLUSTER_PLAN_CONF,
    assert_tables_equal,
    configured,
    run_duckdb_sql,
)

_CENTROID_QUERIES = [
    query
    for query, sql in EXACT_QUERIES.items()
    if "centroids" in sql or "centroid_lines" in sql
]

CASES = [
    *(("ordinary", query) for query in EXACT_QUERIES),
    *(("awkward", query) for query in EXACT_QUERIES),
    *(("empty", query) for query in EXACT_QUERIES),
    *(("no_centroid", query) for query in _CENTROID_QUERIES),
]

# The edge-case dataset also runs with the large-data plans, in a time zone with a fractional-hour UTC offset.
SPARK_CONF_BY_DATASET = {
    "awkward": {**CLUSTER_PLAN_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
}


@pytest.fixture(scope="module")
def data_dirs(data_root, awkward_data, tmp_path_factory):
    return {
        "ordinary": str(data_root / "sf0.001"),
        "awkward": awkward_data,
        "empty": write_dataset(
            tmp_path_factory.mktemp("empty"), {"centroids": [(0, 1.0, 2.0)]}
        ),
        "no_centroid": write_dataset(
            tmp_path_factory.mktemp("no_centroid"),
            make_tables_without_valid_centroids(),
        ),
    }


@pytest.fixture(scope="module")
def results_on(request, spark, data_dirs):
    """Return a function that runs all selected queries on a dataset on first use and caches the results.

    Queries run concurrently because they spend most of their time waiting on small inputs.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    @cache
    def run_queries(dataset):
        def run_query(query):
            return query(spark, data_dirs[dataset]).toArrow()

        with configured(
            spark, SPARK_CONF_BY_DATASET.get(dataset, {})
        ), ThreadPoolExecutor(5) as pool:
            return {
                case["query"]: pool.submit(run_query, case["query"])
                for case in selected_cases
                if case["data"] == dataset
            }

    return run_queries


@pytest.mark.parametrize(("data", "query"), CASES)
def test_query_matches_reference_sql(data, query, results_on, data_dirs):
    assert_tables_equal(
        results_on(data)[query].result(),
        run_duckdb_sql(EXACT_QUERIES[query], data_dirs[data]),
    )
