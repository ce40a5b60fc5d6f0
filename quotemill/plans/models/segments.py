"""Segment markets by product assortment."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.set_clustering import cluster_sets
from quotemill.sources.selections import MARKET_KEY, get_distinct_listings
from quotemill.sources.tables import PRICE_QUOTES


def segment_markets(quotes: DataFrame, k: int = 7) -> DataFrame:
    """Assign each market a ``segment`` using k-means on its L2-normalized product vector.

    Normalization makes the clusters reflect the product mix rather than the number of products.
    """
    return cluster_sets(get_distinct_listings(quotes), MARKET_KEY, "product", k).toDF(
        *MARKET_KEY, "product_count", "segment"
    )


def market_segments(spark: SparkSession, data_dir: str, *, k: int = 7) -> DataFrame:
    """Cluster markets into segments, such as fish, fruit or grain, so that each can be compared with its peers."""
    return segment_markets(PRICE_QUOTES.read(spark, data_dir), k)
