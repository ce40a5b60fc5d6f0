"""Test fitted models against brute-force solutions, simple baselines and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.functions.times import timestamp_ntz_literal
from quotemill.plans.models.expected_price import (
    estimate_unseen_prices,
    expected_price_model,
)
from quotemill.plans.models.forecast import forecast_prices, weekly_price_forecast
from quotemill.plans.models.segments import market_segments
from quotemill.plans.models.suggestions import product_suggestions
from quotemill.plans.models.suspects import score_new_quotes, suspect_quote_scores
from quotemill.plans.pricing.comovement import find_correlated_products
from quotemill.plans.pricing.regional import market_price_levels
from quotemill.plans.pricing.summaries import clipped_mean_price
from quotemill.sources.selections import LISTING_KEY, MARKET_KEY
from quotemill.sources.tables import PRICE_QUOTES, QUOTE_CHANGES
from tests.support import assert_rows, day, make_df, make_quote


def load_quotes(data_dir, *required_columns):
    return pd.read_parquet(PRICE_QUOTES.path(data_dir)).dropna(
        subset=list(required_columns)
    )


def filter_valid_prices(quotes):
    return quotes[np.isfinite(quotes.price) & (quotes.price > 0)]


def mean_abs_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_price_levels_solve_normal_equations(spark, data_dir):
    quotes = filter_valid_prices(load_quotes(data_dir, *LISTING_KEY))
    log_prices = (
        np.log(quotes.price)
        .groupby([quotes[column] for column in LISTING_KEY])
        .mean()
        .unstack()
    )
    incidence = log_prices.notna().to_numpy(dtype=float)
    normal_matrix = (
        np.diag(1 + incidence.sum(axis=1))
        - (incidence / incidence.sum(axis=0)) @ incidence.T
    )
    expected = np.exp(
        np.linalg.solve(normal_matrix, (log_prices - log_prices.mean()).sum(axis=1))
    )

    levels = market_price_levels(spark, data_dir).toPandas().set_index(MARKET_KEY)
    assert len(levels) == len(log_prices)
    assert (
        levels.product_count[log_prices.index].tolist()
        == incidence.sum(axis=1).tolist()
    )
    assert levels.price_level[log_prices.index].to_numpy() == pytest.approx(
        expected, rel=0.0005
    )


def test_clipped_means_match_reference_implementation(spark, data_dir):
    expected = []
    for product, prices in (
        filter_valid_prices(load_quotes(data_dir, "product")).groupby("product").price
    ):
        inliers = prices
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
        expected.append(
            (product, len(inliers), len(prices) - len(inliers), float(inliers.mean()))
        )
    assert_rows(clipped_mean_price(spark, data_dir), expected)


class TestExpectedPrices:
    @staticmethod
    def split(data_dir):
        quotes = load_quotes(data_dir, *LISTING_KEY, "quoted_at").drop_duplicates(
            "quote_id"
        )
        training = filter_valid_prices(quotes[quotes.quoted_at.dt.day % 5 != 0])
        return training, quotes.drop(training.index)

    def test_predicts_all_held_out_quotes_of_known_products(self, spark, data_dir):
        training, held_out = self.split(data_dir)
        result = expected_price_model(spark, data_dir).toPandas()
        expected = held_out[held_out["product"].isin(training["product"])]
        assert sorted(result.quote_id) == sorted(expected.quote_id)
        assert result.price.count() == len(filter_valid_prices(expected))
        assert (np.isfinite(result.expected_price) & (result.expected_price > 0)).all()

    def test_error_is_under_half_of_product_median_baseline(self, spark, sample_dir):
        medians = self.split(sample_dir)[0].groupby("product").price.median()
        result = expected_price_model(spark, sample_dir).toPandas().dropna()
        baseline_error = mean_abs_log_error(
            result["product"].map(medians), result.price
        )
        assert (
            mean_abs_log_error(result.expected_price, result.price)
            < 0.5 * baseline_error
        )

    def test_held_out_prices_do_not_leak(self, spark, awkward_dir):
        quotes_df = PRICE_QUOTES.read(spark, awkward_dir)
        is_held_out = F.dayofmonth("quoted_at") == 1
        perturbed_df = quotes_df.withColumn(
            "price", F.when(is_held_out, 99.0).otherwise(F.col("price"))
        )
        expected_df = estimate_unseen_prices(quotes_df, is_held_out).drop("price")
        assert_rows(
            estimate_unseen_prices(perturbed_df, is_held_out).drop("price"),
            expected_df.collect(),
        )


class TestForecast:
    def test_outperforms_last_price_baseline(self, spark, sample_dir):
        quotes = filter_valid_prices(load_quotes(sample_dir, "product", "quoted_at"))
        weeks = quotes.quoted_at.dt.to_period("W").dt.start_time.dt.date.rename(
            "week_start"
        )
        weekly_medians = (
            quotes.groupby(["product", weeks])
            .price.quantile(0.5, interpolation="lower")
            .reset_index()
        )
        history = (
            weekly_medians[weekly_medians.week_start < date(2024, 11, 4)]
            .groupby("product")
            .price
        )

        result = (
            weekly_price_forecast(spark, sample_dir)
            .toPandas()
            .merge(weekly_medians, how="left")
        )
        assert result.groupby("product").size().to_dict() == {
            name: 4 for name, n in history.size().items() if n >= 8
        }
        assert result.actual_price.equals(result.price)
        assert (result.forecast_price > 0).all()
        baseline_error = mean_abs_log_error(
            result["product"].map(history.last()), result.price
        )
        assert mean_abs_log_error(result.forecast_price, result.price) < baseline_error

    def test_captures_yearly_seasonality_and_ignores_outliers_and_future_data(
        self, spark
    ):
        seasonal_prices = [
            float(10 * np.exp(0.4 * np.sin(2 * np.pi * 7 * week / 365.25)))
            for week in range(56)
        ]
        prices = [*seasonal_prices[:51], seasonal_prices[51] * 10, *[999.0] * 4]
        quotes_df = make_df(
            spark,
            [
                make_quote(week, price=price, quoted_at=day(7 * week))
                for week, price in enumerate(prices)
            ],
        )
        rows = (
            forecast_prices(quotes_df, day(7 * 52).date())
            .orderBy("week_start")
            .collect()
        )
        assert [row.actual_price for row in rows] == [999.0] * 4
        assert [row.forecast_price for row in rows] == pytest.approx(
            seasonal_prices[52:], rel=0.05
        )

    def test_adapts_to_level_shift(self, spark):
        rows = [
            make_quote(week, quoted_at=day(7 * week), price=1.0 if week < 30 else 4.0)
            for week in range(42)
        ] * 20
        forecasts = forecast_prices(make_df(spark, rows), day(7 * 42).date()).collect()
        assert [row.forecast_price for row in forecasts] == pytest.approx(
            [4.0] * 4, rel=0.02
        )

    def test_rejects_non_monday_origin(self, spark):
        with pytest.raises(ValueError, match="Monday"):
            forecast_prices(make_df(spark, []), date(2024, 11, 5))


def test_segments_converge_and_reduce_within_cluster_variance(spark, sample_dir):
    incidence = (
        load_quotes(sample_dir, *LISTING_KEY)
        .groupby(LISTING_KEY)
        .size()
        .unstack()
        .notna()
    )
    result = market_segments(spark, sample_dir).toPandas().set_index(MARKET_KEY)
    assert result.product_count.to_dict() == incidence.sum(axis=1).to_dict()

    labels = result.segment[incidence.index].to_numpy()
    features = incidence.to_numpy() / np.sqrt(
        incidence.to_numpy().sum(axis=1, keepdims=True)
    )
    assert set(labels) == set(range(7))
    centroids = [features[labels == label].mean(axis=0) for label in range(7)]
    distances = np.column_stack(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.9 * ((features - features.mean(axis=0)) ** 2).sum()
    )


class TestSuggestions:
    @staticmethod
    def ranges(quotes):
        return quotes.groupby(MARKET_KEY)["product"].agg(set).to_dict()

    def test_suggests_up_to_five_new_products_per_market(self, spark, data_dir):
        assortments = self.ranges(
            load_quotes(data_dir, *LISTING_KEY).query("quoted_at < '2024-07-01'")
        )
        all_products = set().union(*assortments.values())
        suggestions = dict(
            iter(product_suggestions(spark, data_dir).toPandas().groupby(MARKET_KEY))
        )
        assert set(suggestions) == {
            market
            for market, products in assortments.items()
            if products != all_products
        }
        for market, rows in suggestions.items():
            candidates = all_products - assortments[market]
            assert sorted(rows.place) == [1, 2, 3, 4, 5][: len(candidates)]
            assert rows["product"].is_unique and set(rows["product"]) <= candidates

    def test_hit_count_is_at_least_twice_popularity_baseline(self, spark, sample_dir):
        quotes = load_quotes(sample_dir, *LISTING_KEY)
        training = quotes.query("quoted_at < '2024-07-01'")
        held_out = self.ranges(quotes.query("quoted_at >= '2024-07-01'"))
        market_counts = training.drop_duplicates(LISTING_KEY).groupby("product").size()
        ranking = market_counts.sort_values(ascending=False, kind="stable").index
        baseline = {
            market: set(ranking[~ranking.isin(products)][:5])
            for market, products in self.ranges(training).items()
        }

        def count_hits(suggestions):
            return sum(
                len(products & held_out.get(market, set()))
                for market, products in suggestions.items()
            )

        assert count_hits(
            self.ranges(product_suggestions(spark, sample_dir).toPandas())
        ) >= 2 * count_hits(baseline)


class TestSuspectScores:
    def test_changed_quotes_score_higher_than_unchanged(self, spark, sample_dir):
        changes = pd.read_parquet(QUOTE_CHANGES.path(sample_dir)).query(
            "kind in ('upsert', 'delete')"
        )
        result = suspect_quote_scores(spark, sample_dir).toPandas()
        assert sorted(result.quote_id) == sorted(
            set(load_quotes(sample_dir).query("received_at >= '2024-10-01'").quote_id)
        )
        assert result.changed.equals(result.quote_id.isin(changes.quote_id))
        assert result.score.between(0, 1).all()
        num_changed = result.changed.sum()
        num_unchanged = (~result.changed).sum()
        mann_whitney_u = (
            result.score.rank()[result.changed].sum()
            - num_changed * (num_changed + 1) / 2
        )
        assert mann_whitney_u / (num_changed * num_unchanged) >= 0.75

    def test_changes_after_cutoff_do_not_leak(self, spark, awkward_dir):
        quotes_df = PRICE_QUOTES.read(spark, awkward_dir)
        changes_df = QUOTE_CHANGES.read(spark, awkward_dir)
        cutoff = day(2).date()
        earlier_changes_df = changes_df.where(
            F.col("changed_at") < timestamp_ntz_literal(cutoff)
        )
        expected = (
            score_new_quotes(quotes_df, earlier_changes_df, cutoff)
            .drop("changed")
            .collect()
        )
        assert all(0 <= row.score <= 1 for row in expected)
        assert_rows(
            score_new_quotes(quotes_df, changes_df, cutoff).drop("changed"), expected
        )


def test_top_correlated_products_match_brute_force(spark):
    rng = np.random.default_rng(6)
    prices = pd.DataFrame(
        rng.lognormal(size=(40, 30)), columns=[f"p{i:02}" for i in range(30)]
    )
    prices = prices.assign(p00=0.1).mask(rng.random(prices.shape) < 0.2)
    cells = prices.stack().items()
    rows = [
        make_quote(0, quoted_at=day(7 * week), product=name, price=price)
        for (week, name), price in cells
    ]
    correlations = np.log(prices.drop(columns="p00")).corr(min_periods=26)
    has_price = prices.notna().astype(int)
    expected = [
        (
            product,
            other_product,
            int(has_price[product] @ has_price[other_product]),
            correlation,
        )
        for product in correlations
        for other_product, correlation in correlations[product]
        .drop(product)
        .dropna()
        .nlargest(5)
        .items()
    ]
    assert_rows(
        find_correlated_products(make_df(spark, rows * 2), block_size=8), expected
    )
