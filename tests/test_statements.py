"""Test that every query with a reference SQL statement returns the same result as that statement."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from rentframe.queries.catalog import all_queries
from rentframe.queries.statements import has_statement
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_reference_sql,
    get_physical_plan,
    session_settings,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Together, these queries cover every operator that checks its input size.
SIZE_CHECKED_QUERIES = [
    "sample_n",
    "sampled_price_map",
    "resolve_place_names",
    "comparable_ad_prices",
    "describe_clean",
    "price_histograms",
    "flag_box_stats",
    "category_order",
    "category_median_impact",
    "neighborhood_price_ranking",
    "nearest_station",
    "nearby_place_counts",
    "income_enrichment",
    "spatial_autocorrelation",
    "expensive_areas",
    "build_monthly_listings",
    "merge_new_export",
    "stream_price_alerts",
    "stream_active_ads_by_zone",
]


@contextmanager
def side_by_side(request, spark, data_dir):
    """Run the comparisons for all selected tests in a class concurrently. Each test waits on its own future.

    On small tables, query time is mostly planning and waiting, so this is much faster than running serially.
    """

    def check_query(name):
        result = QUERIES[name](spark, data_dir)
        assert_matches_reference_sql(result, data_dir, name)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        )

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(check_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, data):
        with side_by_side(request, spark, data) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestOnAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_data):
        with side_by_side(request, spark, awkward_data) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, empty_data):
        with side_by_side(request, spark, empty_data) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestOnThePathsForHugeTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_data):
        with session_settings(spark, LARGE_TABLE_SETTINGS), side_by_side(
            request, spark, awkward_data
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", SIZE_CHECKED_QUERIES)
    def test_query(self, comparisons, name):
        comparisons[name].result()
