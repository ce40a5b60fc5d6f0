"""Test trimmed means against exact rational arithmetic."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotemill.operators.means import (
    legacy_means,
    aggregate_price_totals,
    published_trimmed_means,
    rounded_trimmed_means,
    unrounded_trimmed_means,
)
from tests.support import make_df, make_quote


def make_prices_df(spark, groups):
    return make_df(
        spark,
        [
            make_quote(i, price=price)
            for i, prices in enumerate(groups)
            for price in prices
        ],
    )


def compute_group_means(spark, groups):
    """Return each group's legacy and published means, merged from partial aggregates over two hash buckets."""
    totals_df = aggregate_price_totals(
        make_prices_df(spark, groups).selectExpr("*", "hash(price) & 1 AS part"),
        ["quote_id", "part"],
    )
    means = (
        sorted(mean_fn(totals_df, ["quote_id"]).collect())
        for mean_fn in (legacy_means, published_trimmed_means)
    )
    return [
        (legacy.avg_price, published.avg_price) for legacy, published in zip(*means)
    ]


def to_cents(value):
    return (
        math.floor(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1) / 100
    )


def exact_means(prices):
    values = sorted(Fraction(str(price)) for price in prices)
    if len(values) <= 2:
        return to_cents(sum(values) / len(values)), float(sum(values) / len(values))
    return to_cents(sum(values[1:-1]) / len(values)), to_cents(
        sum(values[1:-1]) / (len(values) - 2)
    )


@pytest.mark.parametrize(
    ("prices", "legacy", "trimmed"),
    [
        ([10.0, 10.0, 10.0], 3.33, 10.0),
        ([1.0, 1.01], 1.01, 1.005),
        ([-9.0, -1.0, -1.01, 9.0], -0.5, -1.01),
        ([0.0, 1.0, 1.01, 1e300], 0.5, 1.01),
        ([-1e20, 1.0, 1.01, 1e300], 0.5, 1.01),
        ([1e300], 1e300, 1e300),
        ([1e-15], 0.0, 1e-15),
        ([1.0, 1e12, 1e30], 333333333333.33, 1e12),
        ([1.0, 123456789012.34, 1e17], 41152263004.11, 123456789012.34),
        ([1e308] * 3, 1e308 / 3, 1e308),
        ([-1e300, -1e200, -5e-324, 0.02, 1e200, 1e300], 0.0, 0.0),
        ([0.0, 0.004999999999, 1.0], 0.0, 0.0),
    ],
)
def test_means_handle_rounding_ties_and_extreme_prices(spark, prices, legacy, trimmed):
    assert compute_group_means(spark, [prices]) == [(legacy, trimmed)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-2000, 10**7), min_size=1, max_size=6),
        min_size=40,
        max_size=60,
    )
)
def test_means_are_exact_for_half_cent_prices(spark, half_cents):
    groups = [[count / 200 for count in counts] for counts in half_cents]
    assert compute_group_means(spark, groups) == [
        exact_means(prices) for prices in groups
    ]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(
            st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=7
        ),
        min_size=60,
    )
)
def test_means_are_exact_for_all_finite_doubles(spark, groups):
    price_strings = dict(
        make_prices_df(spark, groups).selectExpr("price", "string(price)").collect()
    )
    assert compute_group_means(spark, groups) == [
        exact_means(price_strings[price] for price in prices) for prices in groups
    ]


def test_trimmed_mean_is_independent_of_outlier_magnitude(spark):
    rng = random.Random(5)
    groups = [
        [round(rng.uniform(-40, 90), rng.choice([2, 3, 17])) for _ in range(1 + n % 5)]
        for n in range(300)
    ]
    exact = [
        sum(Fraction(str(price)) for price in prices) / len(prices) for prices in groups
    ]
    groups_with_outliers = [
        [-outlier, *prices, outlier] for outlier in (9999.0, 1e200) for prices in groups
    ]
    totals_df = aggregate_price_totals(
        make_prices_df(spark, groups_with_outliers), ["quote_id"]
    )
    for mean_fn, convert in (
        (rounded_trimmed_means, to_cents),
        (unrounded_trimmed_means, float),
    ):
        assert [
            row.avg_price for row in sorted(mean_fn(totals_df, ["quote_id"]).collect())
        ] == [*map(convert, exact)] * 2


def test_formatted_mean_has_full_precision_and_no_negative_zero(spark):
    totals_df = aggregate_price_totals(
        make_prices_df(spark, [[1e20, 1.0], [-0.004], [-0.005], [0.5]]), ["quote_id"]
    )
    formatted = [
        row.price_text
        for row in rounded_trimmed_means(totals_df, ["quote_id"])
        .orderBy("quote_id")
        .collect()
    ]
    assert formatted == ["50000000000000000000.50", "0.00", "-0.01", "0.50"]
