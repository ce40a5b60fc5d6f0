"""Price comparisons across provinces and markets."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.times import month_start
from quotemill.operators.medians import build_histogram, compute_lower_median
from quotemill.operators.ranking import top_n_per_group
from quotemill.operators.two_way_effects import fit_row_effects
from quotemill.sources.selections import (
    LISTING_KEY,
    MARKET_KEY,
    filter_price_observations,
    filter_usable_prices,
)
from quotemill.sources.tables import PRICE_QUOTES

_LEVEL_TOLERANCE = 0.0005


def compute_monthly_medians(quotes: DataFrame) -> DataFrame:
    """Compute the lower median ``price`` per province, product and calendar month."""
    group_cols = ["province", "product", "month_start"]
    valid_quotes = filter_usable_prices(quotes, "province", "product", "quoted_at")
    histogram = build_histogram(
        valid_quotes.withColumn("month_start", month_start(F.col("quoted_at"))),
        group_cols,
        "price",
    )
    return compute_lower_median(histogram, group_cols, "price").select(
        *group_cols, F.col("median").alias("price")
    )


def measure_spreads(quotes: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced provinces and their price ratio, per product and month.

    Groups with fewer than two provinces are excluded.
    """
    return (
        compute_monthly_medians(quotes)
        .groupBy("product", "month_start")
        .agg(
            F.count("*").alias("province_count"),
            F.min_by("province", F.struct("price", "province")).alias("low_province"),
            F.min("price").alias("low_price"),
            F.min_by("province", F.struct(-F.col("price"), "province")).alias(
                "high_province"
            ),
            F.max("price").alias("high_price"),
        )
        .filter(F.col("province_count") > 1)
        .withColumn("spread", F.col("high_price") / F.col("low_price"))
    )


def find_movers(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` month-over-month median price changes in each direction, per province and month."""
    ratio = F.col("ratio")
    price_changes = (
        compute_monthly_medians(quotes)
        .withColumn("previous_price", _lag_one_month("price", ["province", "product"]))
        .withColumn("ratio", F.col("price") / F.col("previous_price"))
        .filter(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
    )
    group_cols = ["province", "month_start", "direction"]
    top_movers = top_n_per_group(
        price_changes,
        group_cols,
        [F.when(ratio > 1, -ratio).otherwise(ratio), "product"],
        n,
    )
    return top_movers.select(
        *group_cols, "place", "product", "previous_price", "price", "ratio"
    )


def chain_price_index(quotes: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per province, starting at 100.

    Each month's ``link`` is the geometric mean of the price ratios of the listings that were also priced
    in the previous month. The index is carried forward for months with no matched listings.
    """
    cumulative_window = Window.partitionBy("province").orderBy("month_start")
    return (
        filter_price_observations(quotes)
        .groupBy(*LISTING_KEY, month_start(F.col("quoted_at")).alias("month_start"))
        .agg(F.log(F.avg("price")).alias("log_price"))
        .withColumn(
            "log_ratio", F.col("log_price") - _lag_one_month("log_price", LISTING_KEY)
        )
        .groupBy("province", "month_start")
        .agg(
            F.count("log_ratio").alias("matched_count"),
            F.avg("log_ratio").alias("log_link"),
        )
        .withColumn("link", F.exp("log_link"))
        .withColumn(
            "price_index",
            100
            * F.exp(F.coalesce(F.sum("log_link").over(cumulative_window), F.lit(0.0))),
        )
        .drop("log_link")
    )


def estimate_price_levels(quotes: DataFrame) -> DataFrame:
    """Estimate each market's relative price level: 1.1 means 10% above other markets for the same products.

    Log prices are decomposed into market and product effects by least squares. Market effects are shrunk
    towards zero by one neutral pseudo-observation, to avoid overfitting markets with few products.
    The levels are within 0.05% of the exact solution.
    """
    mean_log_prices = (
        filter_usable_prices(quotes, *LISTING_KEY)
        .groupBy(*LISTING_KEY)
        .agg(F.avg(F.log("price")).alias("value"))
    )
    return fit_row_effects(
        mean_log_prices, MARKET_KEY, "product", math.log1p(_LEVEL_TOLERANCE)
    ).select(
        *MARKET_KEY,
        F.col("cell_count").alias("product_count"),
        F.exp("effect").alias("price_level")
    )


def _lag_one_month(column: str, partition_cols: list[str]) -> Column:
    """Return ``column`` for the previous calendar month in the same partition, or null if that month is missing."""
    window = Window.partitionBy(*partition_cols).orderBy("month_start")
    return F.when(
        F.lag("month_start").over(window) == F.add_months("month_start", -1),
        F.lag(column).over(window),
    )


def province_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lowest- and highest-priced provinces for each product and month."""
    return measure_spreads(PRICE_QUOTES.read(spark, data_dir))


def monthly_price_movers(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """List the products with the largest price changes, for each province's monthly bulletin."""
    return find_movers(PRICE_QUOTES.read(spark, data_dir), n)


def province_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's monthly price index, controlling for changes in the product and market mix."""
    return chain_price_index(PRICE_QUOTES.read(spark, data_dir))


def market_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's price level on a common scale, controlling for product mix."""
    return estimate_price_levels(PRICE_QUOTES.read(spark, data_dir))
