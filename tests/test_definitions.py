"""Test that jobs match their SQL definitions across datasets and join strategies."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.catalog import JOBS
from quotemill.definitions import has_sql_definition, sql_definition
from tests.support import assert_rows, assert_same_rows, query

SQL_DEFINED_JOBS = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITH_LOOKUPS = [
    "watchlist_market_counts",
    "watchlist_cheapest_markets",
    "price_outliers",
    "clipped_mean_price",
    "publish_clean_quotes",
    "similar_markets",
    "mirror_market_groups",
    "frequent_product_sets",
    "repair_broken_lines",
    "independent_markets_per_province",
    "market_price_levels",
    "expected_price_model",
    "market_segments",
    "product_suggestions",
    "suspect_quote_scores",
]


def run_jobs_concurrently(spark, job_names, data_dir):
    """Return a future of (columns, rows) per job. Uses threads, as one job on small tables leaves most cores idle."""

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def get_selected_jobs(request):
    """Return the job names of this module's selected tests that use the requesting fixture."""
    items = [item for item in request.session.items if item.module is request.module]
    return {
        item.callspec.params["name"]
        for item in items
        if request.fixturename in item.fixturenames
    }


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    return run_jobs_concurrently(spark, get_selected_jobs(request), data_dir)


@pytest.fixture(scope="module")
def results_both_ways(spark, spark_without_broadcasts, awkward_dir, request):
    sessions = spark, spark_without_broadcasts
    return [
        run_jobs_concurrently(session, get_selected_jobs(request), awkward_dir)
        for session in sessions
    ]


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(results, data_dir, empty_dir, name):
    columns, rows = results[name].result()
    expected = query(data_dir, sql_definition(name))
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert rows or data_dir == empty_dir, "an empty result would prove nothing"


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_results_match_with_and_without_broadcast_joins(results_both_ways, name):
    (_, default_rows), (_, shuffle_join_rows) = (
        futures[name].result() for futures in results_both_ways
    )
    assert default_rows
    assert_same_rows(shuffle_join_rows, default_rows)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in SQL_DEFINED_JOBS]
)
def test_job_without_sql_definition_handles_empty_tables(spark, empty_dir, name):
    expected = [(None, None, 0, 0, 0, 0)] if name == "approx_variety_counts" else []
    assert_rows(JOBS[name](spark, empty_dir), expected)
