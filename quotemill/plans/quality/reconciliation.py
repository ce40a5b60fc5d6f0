"""Reconciliation of the raw quote files against the structured feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import is_valid_price
from quotemill.operators.key_filter import KeyFilter
from quotemill.operators.medians import compute_counts_and_medians
from quotemill.session import small_tasks
from quotemill.sources.parsing import read_quotes
from quotemill.sources.selections import (
    LISTING_KEY,
    filter_not_null,
    deduplicate_quotes,
)
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize, release


def compare_feeds(file_quotes: DataFrame, feed_quotes: DataFrame) -> DataFrame:
    """Compare quote counts and median prices for each listing in either source.

    ``found_in`` says which sources have the listing, and ``price_ratio`` is the feed median over the file median.
    Duplicate file lines are all counted, while feed redeliveries are deduplicated. Each price is the lower median
    of the finite, positive prices, or null if there are none.
    """
    keyed_quotes = filter_not_null(feed_quotes, *LISTING_KEY).select(
        "quote_id", *LISTING_KEY, "price"
    )
    unique_quotes, duplicate_candidates = KeyFilter.of_frequent(
        feed_quotes, ["quote_id"]
    ).split(keyed_quotes)
    deduplicated = unique_quotes.union(
        deduplicate_quotes(duplicate_candidates, *LISTING_KEY, "price")
    )
    price = F.when(is_valid_price(F.col("price")), F.col("price")).alias("price")
    file_prices = file_quotes.select(*LISTING_KEY, F.lit("file").alias("side"), price)
    feed_prices = deduplicated.select(*LISTING_KEY, F.lit("feed").alias("side"), price)
    with small_tasks(file_prices.sparkSession):
        prices = materialize(file_prices.union(feed_prices))
        medians = materialize(
            compute_counts_and_medians(prices, [*LISTING_KEY, "side"], "price")
        )
    release(prices)
    pivoted = (
        medians.groupBy(*LISTING_KEY)
        .pivot("side", ["file", "feed"])
        .agg(F.sum("count").alias("quote_count"), F.max("median").alias("price"))
    )
    count_cols = ["file_quote_count", "feed_quote_count"]
    found_in = (
        F.when(F.isnull(count_cols[0]), "feed_only")
        .when(F.isnull(count_cols[1]), "files_only")
        .otherwise("both")
    )
    ratio = (F.col("feed_price") / F.col("file_price")).alias("price_ratio")
    comparison = pivoted.withColumn("found_in", found_in).fillna(0, count_cols)
    return comparison.select(
        *LISTING_KEY, "found_in", *count_cols, "file_price", "feed_price", ratio
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings that appear in only one of the two feeds, and price differences between the feeds."""
    return compare_feeds(
        read_quotes(spark, data_dir), PRICE_QUOTES.read(spark, data_dir)
    )
