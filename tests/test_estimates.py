"""Test that sketch estimates stay within their stated error bounds."""

import bisect

import pytest

from quotemill.plans import estimates
from tests.support import query


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent_at_every_cube_level(
    spark, data_dir, tmp_path
):
    exact = query(
        data_dir,
        """SELECT province, CAST(date_trunc('month', quoted_at) AS DATE) AS month_start, count(*),
                  count(DISTINCT (province, market)), count(DISTINCT product),
                  count(DISTINCT (province, market, product))
           FROM price_quotes
           WHERE province IS NOT NULL AND market IS NOT NULL AND product IS NOT NULL AND quoted_at IS NOT NULL
           GROUP BY CUBE (province, month_start)""",
    ).fetchall()
    target = str(tmp_path / "sketches")
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_variety_counts(
            spark, data_dir, target=target
        ).collect()
    }
    assert len(estimated) == len(exact)
    for province, month, quote_count, *distinct_counts in exact:
        assert estimated[province, month][0] == quote_count
        assert estimated[province, month][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert spark.read.parquet(target).count() == sum(
        None not in key for key in estimated
    )


def test_percentiles_are_observed_prices_within_rank_error(spark, data_dir):
    sql = """SELECT product, list(price ORDER BY price) FROM price_quotes
             WHERE product IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY product"""
    prices = dict(query(data_dir, sql).fetchall())
    rows = estimates.approx_price_percentiles(spark, data_dir).collect()
    assert {row.product: row.quote_count for row in rows} == {
        product: len(values) for product, values in prices.items()
    }
    for product, count, *percentiles in rows:
        for quantile, price in zip((0.05, 0.5, 0.95), percentiles, strict=True):
            min_rank = bisect.bisect_left(prices[product], price) + 1
            max_rank = bisect.bisect_right(prices[product], price)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * count + 1)
                <= quantile * count
                <= max_rank + (0.01 * count + 1)
            )


def assert_heavy_hitters(rows, exact_counts, total_count):
    products = {row.product for row in rows}
    assert {
        product
        for product, count in exact_counts.items()
        if count >= 0.005 * total_count
    } <= products
    for row in rows:
        assert row.total_count == total_count
        assert exact_counts[row.product] >= 0.004 * total_count
        assert (
            abs(row.quote_estimate - exact_counts[row.product]) <= 0.001 * total_count
        )


def test_finds_heavy_hitters(spark, data_dir):
    sql = "SELECT product, count(*) FROM price_quotes WHERE product IS NOT NULL GROUP BY product"
    counts = dict(query(data_dir, sql).fetchall())
    assert_heavy_hitters(
        estimates.approx_most_quoted_products(spark, data_dir).collect(),
        counts,
        sum(counts.values()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = """CASE WHEN id % 1000 < 333 THEN 'hot' WHEN id % 1000 < 338 THEN 'just in'
                      WHEN id % 1000 < 341 THEN 'just out' ELSE string(id) END AS product"""
    rows = estimates.estimate_frequent_products(
        spark.range(400_000, numPartitions=7).selectExpr(product_expr)
    ).collect()
    assert_heavy_hitters(
        rows, {"hot": 133_200, "just in": 2000, "just out": 1200}, 400_000
    )
