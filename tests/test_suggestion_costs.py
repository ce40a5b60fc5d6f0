"""Tests that product suggestion votes are aggregated within partitions to limit shuffle volume."""

import random

from quotemill.plans.models import suggestions
from tests.costs import measured
from tests.support import assert_rows, make_df, make_quote


def ranges(spark, num_markets):
    rng = random.Random(1)
    listings = [
        (market, product)
        for market in range(num_markets)
        for product in [*range(8), *rng.sample(range(8, 900), 3)]
    ]
    return make_df(
        spark,
        [
            make_quote(0, market=str(market), product=str(product))
            for market, product in listings
        ],
    )


def test_avoids_shuffling_all_market_product_pairs(spark):
    with measured(spark) as metrics:
        assert len(suggestions.suggest_products(ranges(spark, 1000)).collect()) == 5000
    assert metrics.shuffled_rows < 1000 * 900 / 3


def test_suggestions_are_independent_of_tile_size(spark, monkeypatch):
    expected = suggestions.suggest_products(ranges(spark, 12)).collect()
    monkeypatch.setattr(suggestions, "_TILE_MARKETS", 1)
    monkeypatch.setattr(suggestions, "_TILE_PRODUCTS", 9)
    assert_rows(suggestions.suggest_products(ranges(spark, 12)), expected)
