"""Market similarity, mirrored price detection and frequent product sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.coincidence_groups import find_coincidence_groups
from quotemill.operators.itemsets import find_frequent_itemsets
from quotemill.operators.set_similarity import find_similar_sets
from quotemill.sources.selections import (
    MARKET_KEY,
    get_distinct_listings,
    filter_price_observations,
)
from quotemill.sources.tables import PRICE_QUOTES

MIN_MIRRORED_PRODUCTS = 5


def find_similar_markets(
    quotes: DataFrame, min_similarity: float = 0.8, min_products: int = 10
) -> DataFrame:
    """Find all pairs of markets whose assortments have a Jaccard similarity of at least ``min_similarity``."""
    memberships = get_distinct_listings(quotes).select(
        F.struct(*MARKET_KEY).alias("owner"), F.col("product").alias("item")
    )
    market_cols = [
        F.col(f"owner_{side}.{field}").alias(f"{field}_{side}")
        for side in ("a", "b")
        for field in MARKET_KEY
    ]
    return find_similar_sets(memberships, min_similarity, min_products).select(
        *market_cols, "shared_count", "similarity"
    )


def to_price_claims(quotes: DataFrame, market: Column) -> DataFrame:
    """Map price observations to ``member`` (market), ``topic`` (product) and ``claim`` (price and timestamp)."""
    claim = F.struct("price", "quoted_at").alias("claim")
    return filter_price_observations(quotes).select(
        market.alias("member"), F.col("product").alias("topic"), claim
    )


def find_mirror_groups(
    quotes: DataFrame, min_products: int = MIN_MIRRORED_PRODUCTS
) -> DataFrame:
    """Return each market that mirrors another, with its group's minimum market key and size.

    Two markets mirror each other if they quoted the same price at the same timestamp for at least
    ``min_products`` distinct products. Groups are the connected components of these links.
    """
    claims = to_price_claims(quotes, F.struct(*MARKET_KEY))
    group_key_cols = [
        F.col(f"group.{field}").alias(f"group_{field}") for field in MARKET_KEY
    ]
    return find_coincidence_groups(claims, min_products).select(
        "member.*", *group_key_cols, "group_size"
    )


def find_frequent_sets(
    quotes: DataFrame, min_share: float = 0.05, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products with a support of at least ``min_share`` across all markets."""
    return find_frequent_itemsets(
        get_distinct_listings(quotes), MARKET_KEY, "product", min_share, max_size
    ).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("count").alias("market_count"),
    )


def similar_markets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.8,
    min_products: int = 10,
) -> DataFrame:
    """Find pairs of markets with nearly identical assortments that could substitute for each other."""
    return find_similar_markets(
        PRICE_QUOTES.read(spark, data_dir), min_similarity, min_products
    )


def mirror_market_groups(
    spark: SparkSession, data_dir: str, *, min_products: int = MIN_MIRRORED_PRODUCTS
) -> DataFrame:
    """Find groups of markets that republish each other's prices and are effectively a single source."""
    return find_mirror_groups(PRICE_QUOTES.read(spark, data_dir), min_products)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.05, max_size: int = 4
) -> DataFrame:
    """Find sets of products that are frequently sold by the same market."""
    return find_frequent_sets(PRICE_QUOTES.read(spark, data_dir), min_share, max_size)
