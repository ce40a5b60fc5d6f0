"""Product coverage from the market level up to the national level. Prices are not used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import split_join
from quotemill.operators.ranking import build_rank_table
from quotemill.sources.selections import (
    LISTING_KEY,
    MARKET_KEY,
    filter_not_null,
    get_distinct_listings,
)
from quotemill.sources.tables import PRICE_QUOTES


def roll_up_regions(quotes: DataFrame) -> DataFrame:
    """Compute exact market, product, listing and quote counts at the ``city``, ``province`` and ``all`` grains.

    Each grain is computed from one shared pre-aggregation. ``rollup`` would expand that input twelvefold
    for the distinct counts, and would omit the ``all`` row for an empty feed.
    """
    city_listings = (
        filter_not_null(quotes, *LISTING_KEY).groupBy(*LISTING_KEY, "city").count()
    )
    all_listings = city_listings.groupBy(*LISTING_KEY).agg(
        F.sum("count").alias("count")
    )
    count_exprs = [
        F.count_distinct(*MARKET_KEY).alias("market_count"),
        F.count_distinct("product").alias("product_count"),
        F.count("*").alias("listing_count"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("quote_count"),
    ]

    def aggregate_at_grain(
        listing_counts: DataFrame, grain: str, *keys: str
    ) -> DataFrame:
        return (
            listing_counts.groupBy(*keys)
            .agg(*count_exprs)
            .select(F.lit(grain).alias("grain"), "*")
        )

    return (
        aggregate_at_grain(city_listings, "city", "province", "city")
        .unionByName(
            aggregate_at_grain(all_listings, "province", "province"),
            allowMissingColumns=True,
        )
        .unionByName(aggregate_at_grain(all_listings, "all"), allowMissingColumns=True)
    )


def build_directory(quotes: DataFrame) -> DataFrame:
    """Return each market's sorted products and its provincial and national rank by product count."""
    listings = get_distinct_listings(quotes)
    product_counts = listings.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("product_count")
    )
    ranks = build_rank_table(
        product_counts, ["product_count"], "province_rank", within=["province"]
    ).join(
        build_rank_table(product_counts, ["product_count"], "national_rank"),
        "product_count",
    )
    assortments = listings.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("product_count"),
        F.sort_array(F.collect_list("product")).alias("products"),
    )
    return split_join(assortments, ranks, ["province", "product_count"]).select(
        *MARKET_KEY, "product_count", "province_rank", "national_rank", "products"
    )


def measure_coverage(quotes: DataFrame) -> DataFrame:
    """Count the markets per province and product, with their share of the province's markets and listings."""
    listings = get_distinct_listings(quotes)
    market_counts = listings.groupBy("province", "product").agg(
        F.count("*").alias("market_count")
    )
    province_totals = listings.groupBy("province").agg(
        F.count_distinct("market").alias("markets"), F.count("*").alias("pairs")
    )
    return split_join(market_counts, province_totals, ["province"]).select(
        *market_counts.columns,
        (F.col("market_count") / F.col("markets")).alias("market_share"),
        (F.col("market_count") / F.col("pairs")).alias("listing_share"),
    )


def find_exclusive_products(quotes: DataFrame) -> DataFrame:
    """Return the products quoted in exactly one province, with their market and quote counts."""
    return (
        filter_not_null(quotes, *LISTING_KEY)
        .groupBy("product", "province")
        .agg(
            F.count_distinct("market").alias("market_count"),
            F.count("*").alias("quote_count"),
        )
        .groupBy("product")
        .agg(
            F.count("*").alias("provinces"),
            F.min(F.struct("province", "market_count", "quote_count")).alias("only"),
        )
        .filter(F.col("provinces") == 1)
        .select("product", "only.*")
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed at the city, province and national levels in one table."""
    return roll_up_regions(PRICE_QUOTES.read(spark, data_dir))


def market_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a directory of all markets with their products and ranks by product count."""
    return build_directory(PRICE_QUOTES.read(spark, data_dir))


def product_coverage_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's market coverage in each province."""
    return measure_coverage(PRICE_QUOTES.read(spark, data_dir))


def exclusive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that are quoted in only one province."""
    return find_exclusive_products(PRICE_QUOTES.read(spark, data_dir))
