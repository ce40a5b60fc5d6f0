"""Compare product assortments across provinces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import repartition_by_key
from quotemill.sources.parsing import parse_provinces
from quotemill.sources.selections import filter_not_null
from quotemill.sources.tables import PRICE_QUOTES, PROVINCE_LINES
from quotemill.workspace import materialize, materialize_and_measure

# More distinct names than this indicates invalid data and would produce over a billion pairs.
MAX_PROVINCES = 50_000


def find_assortment_gaps(quotes: DataFrame, provinces: DataFrame) -> DataFrame:
    """For each active province, find the missing products that most active provinces sell.

    A province is active if it is in ``provinces`` and has a quote. Array sizes are bounded by the size of ``provinces``.
    """
    province_products = materialize(
        _get_province_products(quotes).join(provinces, "province", "left_semi")
    )
    return (
        _collect_provinces_by_product(province_products)
        .withColumn("active", province_products.agg(F.collect_set("province")).scalar())
        .filter(2 * F.size("sellers") > F.size("active"))
        .select(
            F.explode(F.array_except("active", "sellers")).alias("province"),
            "product",
            F.size("sellers").cast("bigint").alias("province_count"),
        )
    )


def measure_overlap(quotes: DataFrame) -> DataFrame:
    """Compute shared and exclusive product counts and the Jaccard similarity for each pair of provinces.

    The result covers every pair, so it requires a cross join. Provinces are counted first, and exceeding
    ``MAX_PROVINCES`` raises an error. To avoid generating pairs per product, products sold in the same
    provinces are pre-aggregated, and those sold in a single province generate no pairs.
    """
    province_products = materialize(_get_province_products(quotes))
    product_counts, metrics = materialize_and_measure(
        province_products.groupBy("province").count(), provinces=F.count("*")
    )
    if metrics["provinces"] > MAX_PROVINCES:
        raise ValueError(
            f"{metrics['provinces']} province names are too many to pair; clean them first"
        )
    all_pairs = (
        repartition_by_key(product_counts, "province")
        .toDF("province_a", "size_a")
        .crossJoin(product_counts.toDF("province_b", "size_b"))
    )
    remaining_provinces = F.slice("sellers", F.col("position") + 2, F.size("sellers"))
    shared_counts = (
        _collect_provinces_by_product(province_products)
        .groupBy("sellers")
        .count()
        .select("*", F.posexplode("sellers").alias("position", "province_a"))
        .select(
            "province_a", F.explode(remaining_provinces).alias("province_b"), "count"
        )
        .groupBy("province_a", "province_b")
        .agg(F.sum("count").alias("shared_count"))
    )
    intersection_size = F.coalesce("shared_count", F.lit(0))
    pair_counts = all_pairs.filter(F.col("province_a") < F.col("province_b")).join(
        shared_counts, ["province_a", "province_b"], "left"
    )
    return pair_counts.select(
        "province_a",
        "province_b",
        intersection_size.alias("shared_count"),
        (F.col("size_a") - intersection_size).alias("only_a"),
        (F.col("size_b") - intersection_size).alias("only_b"),
        (
            intersection_size / (F.col("size_a") + F.col("size_b") - intersection_size)
        ).alias("overlap"),
    )


def _get_province_products(quotes: DataFrame) -> DataFrame:
    return (
        filter_not_null(quotes, "province", "product")
        .select("province", "product")
        .distinct()
    )


def _collect_provinces_by_product(province_products: DataFrame) -> DataFrame:
    return province_products.groupBy("product").agg(
        F.sort_array(F.collect_list("province")).alias("sellers")
    )


def province_assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the widely sold products that are missing from each province."""
    provinces = parse_provinces(PROVINCE_LINES.read(spark, data_dir))
    return find_assortment_gaps(PRICE_QUOTES.read(spark, data_dir), provinces)


def province_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product assortment overlap for each pair of provinces."""
    return measure_overlap(PRICE_QUOTES.read(spark, data_dir))
