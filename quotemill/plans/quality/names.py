"""Consistency checks for name spellings and market-to-city mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import normalize_name, normalize_province
from quotemill.operators.joins import split_join
from quotemill.operators.ranking import most_frequent
from quotemill.sources.selections import MARKET_KEY, filter_not_null
from quotemill.sources.tables import PRICE_QUOTES

_NAME_FIELDS = ["product", "market", "province"]


def find_city_conflicts(quotes: DataFrame) -> DataFrame:
    """Return markets that report multiple cities, with the most frequent city and the count of rows that differ."""
    return (
        filter_not_null(quotes, *MARKET_KEY)
        .filter(F.col("city") != "")
        .groupBy(*MARKET_KEY, "city")
        .count()
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("city_count"),
            most_frequent("city", "count").alias("main_city"),
            (F.sum("count") - F.max("count")).alias("stray_count"),
        )
        .filter(F.col("city_count") > 1)
    )


def find_spelling_variants(quotes: DataFrame) -> DataFrame:
    """Return spellings that share a normalized form within a field, each with the most frequent variant."""
    spelling = F.col("spelling")
    normalized_name = F.when(
        F.col("field") == "province", normalize_province(spelling)
    ).otherwise(normalize_name(spelling))
    spellings = (
        filter_not_null(
            quotes.unpivot([], _NAME_FIELDS, "field", "spelling"), "spelling"
        )
        .groupBy("field", "spelling")
        .agg(F.count("*").alias("quote_count"))
        .withColumn("name", F.struct("field", normalized_name.alias("form")))
    )
    names_with_variants = (
        spellings.groupBy("name")
        .agg(
            most_frequent("spelling", "quote_count").alias("preferred"),
            F.count("*").alias("variants"),
        )
        .filter(F.col("variants") > 1)
    )
    return split_join(spellings, names_with_variants, ["name"]).select(
        "field", "spelling", "preferred", "quote_count"
    )


def market_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets with conflicting city values, which cause duplicates in seller lists."""
    return find_city_conflicts(PRICE_QUOTES.read(spark, data_dir))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table that maps variants in character width, case or spacing to the canonical spelling."""
    return find_spelling_variants(PRICE_QUOTES.read(spark, data_dir))
