"""Product variety analyses by province. Prices are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.plans.census.defaults import CLAM, SHANDONG
from quotemill.plans.census.delivery import RETURN_ONLY, OutputOptions
from quotemill.sources.parsing import read_quotes
from quotemill.sources.selections import filter_not_null


def count_products(quotes: DataFrame) -> DataFrame:
    """Count the distinct products in each province."""
    return quotes.groupBy("province").agg(
        F.count_distinct("product").alias("product_count")
    )


def rank_provinces_by_variety(quotes: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` province names by descending distinct product count, breaking ties by ascending name."""
    return _get_top_provinces(count_products(quotes), k)


def find_common_products(quotes: DataFrame, k: int = 3) -> DataFrame:
    """Return the products common to the top ``k`` provinces by variety; empty if there are fewer than ``k`` provinces."""
    province_products = (
        filter_not_null(quotes, "province", "product")
        .select("province", "product")
        .distinct()
    )
    top_provinces = _get_top_provinces(
        province_products.groupBy("province").agg(F.count("*").alias("product_count")),
        k,
    )
    province_counts = (
        province_products.join(F.broadcast(top_provinces), "province")
        .groupBy("product")
        .count()
    )
    return province_counts.filter(F.col("count") == k).select("product")


def share_of_listings(
    quotes: DataFrame, province: str = SHANDONG, product: str = CLAM
) -> DataFrame:
    """Return one row: the province's distinct (market, product) count, the count for ``product``, and the ratio."""
    listings = (
        quotes.filter(F.col("province") == province)
        .select("market", "product")
        .distinct()
    )
    return _compute_proportion(listings, F.col("product") == product)


def compute_share_of_markets(
    quotes: DataFrame, province: str = SHANDONG, product: str = CLAM
) -> DataFrame:
    """Return one row: the province's market count, the number that quote ``product``, and the ratio."""
    sells_product = F.bool_or(F.col("product") == product).alias("sells")
    return _compute_proportion(
        quotes.filter(F.col("province") == province)
        .groupBy("market")
        .agg(sells_product),
        F.col("sells"),
    )


def _get_top_provinces(product_counts: DataFrame, k: int) -> DataFrame:
    return (
        product_counts.orderBy(F.desc("product_count"), "province")
        .limit(k)
        .select("province")
    )


def _compute_proportion(df: DataFrame, condition: Column) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("total_count"), F.count_if(condition).alias("match_count")
    )
    return counts.withColumn(
        "proportion", F.try_divide("match_count", "total_count").cast("float")
    )


def products_per_province(
    spark: SparkSession, source: str, *, delivery: OutputOptions = RETURN_ONLY
) -> DataFrame:
    """Report the number of distinct products in each province."""
    return delivery.send(
        count_products(read_quotes(spark, source)), "products_per_province"
    )


def top_provinces_by_variety(
    spark: SparkSession,
    source: str,
    *,
    k: int = 5,
    delivery: OutputOptions = RETURN_ONLY
) -> DataFrame:
    """List the provinces with the most distinct products, in rank order."""
    return delivery.send(
        rank_provinces_by_variety(read_quotes(spark, source), k),
        "top_provinces_by_variety",
    )


def common_products_of_top_provinces(
    spark: SparkSession,
    source: str,
    *,
    k: int = 3,
    delivery: OutputOptions = RETURN_ONLY
) -> DataFrame:
    """List the products sold in all of the top ``k`` provinces by variety."""
    return delivery.send(
        find_common_products(read_quotes(spark, source), k),
        "common_products_of_top_provinces",
    )


def product_listing_share(
    spark: SparkSession,
    source: str,
    *,
    province: str = SHANDONG,
    product: str = CLAM,
    delivery: OutputOptions = RETURN_ONLY
) -> DataFrame:
    """Report one product's share of a province's distinct listings."""
    quotes = read_quotes(spark, source, mentioning=[province])
    return delivery.send(
        share_of_listings(quotes, province, product), "product_listing_share"
    )


def product_market_share(
    spark: SparkSession,
    source: str,
    *,
    province: str = SHANDONG,
    product: str = CLAM,
    delivery: OutputOptions = RETURN_ONLY
) -> DataFrame:
    """Report the fraction of a province's markets that sell one product."""
    quotes = read_quotes(spark, source, mentioning=[province])
    return delivery.send(
        compute_share_of_markets(quotes, province, product), "product_market_share"
    )
