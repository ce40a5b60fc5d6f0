"""Approximate aggregations using sketches, whose size is bounded regardless of input volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import month_start
from quotemill.sources.selections import (
    LISTING_KEY,
    MARKET_KEY,
    filter_not_null,
    filter_usable_prices,
)
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize

_DISTINCT_COUNT_KEYS = {
    "market": MARKET_KEY,
    "product": ["product"],
    "listing": LISTING_KEY,
}
# 2**14 registers take 16 KB at most and have a standard error of 0.8%.
_LOG2_REGISTERS = 14

_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# With this many counters, the error of an estimated count is below 0.03% of the total row count.
_MAX_TRACKED_PRODUCTS = 10_000
_MIN_REPORTED_SHARE = 0.0045
# At most this many products can each account for 0.4% of the rows.
_MAX_REPORTED_PRODUCTS = 250
_MERGE_GROUPS = 256


def build_cardinality_sketches(quotes: DataFrame) -> DataFrame:
    """Count quotes and build HyperLogLog sketches of markets, products and listings per province and month."""
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _LOG2_REGISTERS).alias(f"{name}_sketch")
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    ]
    return (
        filter_not_null(quotes, *LISTING_KEY, "quoted_at")
        .groupBy("province", month_start(F.col("quoted_at")).alias("month_start"))
        .agg(F.count("*").alias("quote_count"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per province and month, per province, per month and overall; a null key means "all".

    Filter the output of :func:`build_cardinality_sketches` first to restrict the estimates to a period or region.
    """
    estimates = [
        F.coalesce(F.sum("quote_count"), F.lit(0)).alias("quote_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
                f"{name}_estimate"
            )
            for name in _DISTINCT_COUNT_KEYS
        ),
    ]
    keys = ["province", "month_start"]
    subtotals = sketches.groupingSets([keys, ["province"], ["month_start"]], *keys).agg(
        *estimates
    )
    return subtotals.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def estimate_percentiles(quotes: DataFrame) -> DataFrame:
    """Return the count and the approximate 5th, 50th and 95th percentiles of each product's valid prices."""
    percentile_array = F.percentile_approx(
        "price", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    percentiles = [
        percentile_array[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return (
        filter_usable_prices(quotes, "product")
        .groupBy("product")
        .agg(F.count("*").alias("quote_count"), *percentiles)
    )


def estimate_frequent_products(quotes: DataFrame) -> DataFrame:
    """Return estimated counts for all products with at least 0.5% of the quotes, and none with less than 0.4%.

    Each task builds one frequent-items sketch. They are merged in two stages so that no task receives all of them.
    """
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product"), F.lit(_MAX_TRACKED_PRODUCTS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_PRODUCTS)
    )
    top_products = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_MAX_REPORTED_PRODUCTS)
    )
    return (
        filter_not_null(quotes, "product")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total_count"))
        .groupBy(F.lit("all").alias("merge_group"))
        .agg(merged_sketch.alias("sketch"), F.sum("total_count").alias("total_count"))
        .select(
            F.inline(top_products).alias("product", "quote_estimate"), "total_count"
        )
        .filter(F.col("quote_estimate") >= _MIN_REPORTED_SHARE * F.col("total_count"))
    )


def approx_variety_counts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write monthly sketches per province to ``target`` and use them to estimate distinct counts at every level."""
    return estimate_distinct_counts(
        materialize(
            build_cardinality_sketches(PRICE_QUOTES.read(spark, data_dir)), target
        )
    )


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median price and 5th to 95th percentile range."""
    return estimate_percentiles(PRICE_QUOTES.read(spark, data_dir))


def approx_most_quoted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently quoted products, using bounded memory regardless of product cardinality."""
    return estimate_frequent_products(PRICE_QUOTES.read(spark, data_dir))
