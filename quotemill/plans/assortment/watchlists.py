"""Evaluate all watchlists in a single pass over the quotes.

A watchlist's provinces and products are sets: nulls and duplicates are ignored, and a null list is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup
from quotemill.operators.means import compute_exact_sums, aggregate_price_totals
from quotemill.operators.ranking import top_n_per_group
from quotemill.plans.pricing.current import get_latest_quotes
from quotemill.sources.selections import MARKET_KEY, get_distinct_listings
from quotemill.sources.tables import PRICE_QUOTES, WATCHLISTS


def count_matching_markets(quotes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """For each watchlist, count the markets in its provinces that sell any of its products and those that sell all."""
    watchlist_lookup = _build_watchlist_lookup(watchlists)
    counts = (
        watchlist_lookup.join(
            get_distinct_listings(_prefilter_watched_quotes(quotes, watchlist_lookup))
        )
        .groupBy("watch_id", "list_size", *MARKET_KEY)
        .count()
        .groupBy("watch_id")
        .agg(
            F.count("*").alias("any_count"),
            F.count_if(F.col("count") == F.col("list_size")).alias("all_count"),
        )
    )
    return (
        watchlists.select("watch_id")
        .join(counts, "watch_id", "left")
        .fillna(0, ["any_count", "all_count"])
    )


def find_cheapest_markets(
    quotes: DataFrame, watchlists: DataFrame, n: int = 3
) -> DataFrame:
    """For each watchlist, return the ``n`` cheapest markets that sell all its products, by total current price."""
    watchlist_lookup = _build_watchlist_lookup(watchlists)
    basket_key = ["watch_id", "list_size", *MARKET_KEY]
    totals = compute_exact_sums(
        aggregate_price_totals(
            watchlist_lookup.join(
                get_latest_quotes(_prefilter_watched_quotes(quotes, watchlist_lookup))
            ),
            basket_key,
        ),
        basket_key,
    )
    complete_baskets = totals.filter(
        F.col("quote_count") == F.col("list_size")
    ).withColumnRenamed("total", "basket_price")
    cheapest = top_n_per_group(
        complete_baskets, ["watch_id"], ["basket_price", *MARKET_KEY], n
    )
    return cheapest.select("watch_id", "place", *MARKET_KEY, "basket_price")


def _build_watchlist_lookup(watchlists: DataFrame) -> Lookup:
    """Explode watchlists into a lookup of ``watch_id`` and ``list_size`` keyed by (province, product)."""
    entries = (
        watchlists.withColumns(
            {
                name: F.array_distinct(F.array_compact(name))
                for name in ("provinces", "products")
            }
        )
        .withColumn("province", F.explode("provinces"))
        .select(
            "watch_id",
            F.size("products").alias("list_size"),
            "province",
            F.explode("products").alias("product"),
        )
    )
    return Lookup.of(entries, ["province", "product"])


def _prefilter_watched_quotes(quotes: DataFrame, watchlist_lookup: Lookup) -> DataFrame:
    """Drop quotes that match no watchlist, but only if the lookup is broadcast and no shuffle is needed."""
    return (
        watchlist_lookup.join(quotes, "left_semi")
        if watchlist_lookup.is_broadcast()
        else quotes
    )


def watchlist_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many markets sell any of each watchlist's products, and how many sell all of them."""
    return count_matching_markets(
        PRICE_QUOTES.read(spark, data_dir), WATCHLISTS.read(spark, data_dir)
    )


def watchlist_cheapest_markets(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Report the cheapest markets that sell every product on each watchlist."""
    return find_cheapest_markets(
        PRICE_QUOTES.read(spark, data_dir), WATCHLISTS.read(spark, data_dir), n
    )
