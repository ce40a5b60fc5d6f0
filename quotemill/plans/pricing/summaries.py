"""Summary statistics and outlier detection for product prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import month_start
from quotemill.operators.clipping import sigma_clip
from quotemill.operators.joins import Lookup
from quotemill.operators.means import aggregate_price_totals, published_trimmed_means
from quotemill.operators.medians import build_histogram, compute_lower_median
from quotemill.operators.ranking import top_n_per_group
from quotemill.sources.selections import (
    LISTING_KEY,
    deduplicate_quotes,
    filter_finite_prices,
    filter_usable_prices,
)
from quotemill.sources.tables import PRICE_QUOTES


def summarise_prices(quotes: DataFrame) -> DataFrame:
    """Compute the count, minimum, lower median, maximum and trimmed mean of finite prices per province and product."""
    group_cols = ["province", "product"]
    histogram = build_histogram(
        deduplicate_quotes(
            filter_finite_prices(quotes, *group_cols), *group_cols, "price"
        ),
        group_cols,
        "price",
    )
    means = published_trimmed_means(
        aggregate_price_totals(histogram, group_cols, "weight"), group_cols
    )
    return means.join(
        compute_lower_median(histogram, group_cols, "price"), group_cols
    ).select(
        *group_cols,
        "quote_count",
        "min_price",
        F.col("median").alias("median_price"),
        "max_price",
        "avg_price"
    )


def rank_most_expensive_products(quotes: DataFrame, n: int = 10) -> DataFrame:
    """Return each province's top ``n`` products by maximum price, with the first market by name quoting that price."""
    top_market = F.min_by("market", F.struct(-F.col("price"), "market"))
    max_prices = (
        filter_finite_prices(quotes, *LISTING_KEY)
        .groupBy(*LISTING_KEY)
        .agg(F.max("price").alias("price"))
        .groupBy("province", "product")
        .agg(F.max("price").alias("max_price"), top_market.alias("market"))
    )
    top_products = top_n_per_group(
        max_prices, ["province"], [F.desc("max_price"), "product"], n
    )
    return top_products.select("province", "place", "product", "max_price", "market")


def find_outliers(
    quotes: DataFrame, factor: float = 4.0, min_quotes: int = 5, unique: bool = False
) -> DataFrame:
    """Return quotes that are at least ``factor`` times above or below their product's monthly median.

    Months with fewer than ``min_quotes`` quotes for the product are skipped because the median is unreliable.
    Set ``unique`` to skip input deduplication when quote ids are known to be unique.
    """
    group_cols = ["product", "month"]
    valid_quotes = filter_usable_prices(quotes, "product", "quoted_at").withColumn(
        "month", month_start(F.col("quoted_at"))
    )
    unique_quotes = (
        valid_quotes
        if unique
        else deduplicate_quotes(valid_quotes, *group_cols, "price")
    )
    medians = compute_lower_median(
        build_histogram(unique_quotes, group_cols, "price"), group_cols, "price"
    )
    price, median = F.col("price"), F.col("median")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        Lookup.of(medians.filter(F.col("count") >= min_quotes), group_cols)
        .join(valid_quotes.select("quote_id", *LISTING_KEY, "price", "month"))
        .select(
            "quote_id",
            *LISTING_KEY,
            "price",
            median.alias("median_price"),
            direction.alias("direction")
        )
        .filter(F.col("direction").isNotNull())
        .distinct()
    )


def clip_prices(quotes: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each product's mean price after iteratively dropping prices beyond ``sigmas`` standard deviations."""
    clipped = sigma_clip(
        filter_usable_prices(quotes, "product"), "product", "price", sigmas
    )
    return clipped.withColumnRenamed("mean", "avg_price")


def trimmed_means_all_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices per province and product, deduplicating redelivered quotes."""
    return summarise_prices(PRICE_QUOTES.read(spark, data_dir))


def dearest_products_per_province(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """List each province's most expensive products and the market with the highest price for each."""
    return rank_most_expensive_products(PRICE_QUOTES.read(spark, data_dir), n)


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 4.0, min_quotes: int = 5
) -> DataFrame:
    """Detect price outliers that suggest a misplaced decimal point or an incorrect unit."""
    return find_outliers(PRICE_QUOTES.read(spark, data_dir), factor, min_quotes)


def clipped_mean_price(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Compute each product's sigma-clipped mean price, with no fixed limit on the number of outliers removed."""
    return clip_prices(PRICE_QUOTES.read(spark, data_dir), sigmas)
