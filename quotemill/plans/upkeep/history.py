"""Price history for each listing, stored as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.sequences import collapse_equal_value_runs
from quotemill.session import tasks_for_rows
from quotemill.sources.selections import LISTING_KEY, filter_price_observations
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize


def build_price_history(quotes: DataFrame) -> DataFrame:
    """Return one row per listing and interval of constant price. The current interval has a null ``valid_to``.

    If several quotes share a timestamp, the one with the highest ``quote_id`` is used.
    """
    observations = (
        filter_price_observations(quotes)
        .groupBy(*LISTING_KEY, "quoted_at")
        .agg(F.max_by("price", "quote_id").alias("price"))
    )
    return collapse_equal_value_runs(
        observations, LISTING_KEY, "quoted_at", "price"
    ).withColumnRenamed("length", "quote_count")


def price_history_spells(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write a price history table for single-row point-in-time lookups."""
    quotes = PRICE_QUOTES.read(spark, data_dir)
    # A task can hold each quote twice, name columns included: in a hash table or sort, and in the next shuffle buffer.
    with tasks_for_rows(spark, 2 * quotes.count()):
        return materialize(build_price_history(quotes), target)
