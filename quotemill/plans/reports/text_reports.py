"""Plain-text reports. Each is written as UTF-8 to a new directory given by ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sentences import (
    MARKET_COUNT_TEMPLATE,
    ROUNDED_MEAN_PRICE_TEMPLATE,
    format_sentence,
)
from quotemill.operators.means import aggregate_price_totals, rounded_trimmed_means
from quotemill.plans.census.markets import count_markets
from quotemill.sinks.text import write_report
from quotemill.sources.parsing import read_quotes
from quotemill.sources.selections import deduplicate_quotes, filter_finite_prices
from quotemill.sources.tables import PRICE_QUOTES


def describe_market_counts(
    quotes: DataFrame, template: str = MARKET_COUNT_TEMPLATE
) -> DataFrame:
    """Format one ``line`` per province. The template may use ``{province}`` and ``{market_count}``."""
    return count_markets(quotes).select(format_sentence(template).alias("line"))


def describe_mean_prices(
    quotes: DataFrame, template: str = ROUNDED_MEAN_PRICE_TEMPLATE
) -> DataFrame:
    """Format one ``line`` per province and product.

    The template may use ``{province}``, ``{product}``, ``{avg_price}`` and ``{price_text}``. The price is the
    trimmed mean of the finite prices after deduplicating redeliveries, rounded to the cent. ``price_text``
    keeps every digit, even if the price is too large for a double to represent to the cent.
    """
    keys = ["province", "product"]
    totals = aggregate_price_totals(
        deduplicate_quotes(filter_finite_prices(quotes, *keys), *keys, "price"), keys
    )
    return rounded_trimmed_means(totals, keys).select(
        *keys, format_sentence(template).alias("line")
    )


def report_lines(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    template: str = MARKET_COUNT_TEMPLATE
) -> DataFrame:
    """Write a text report of the number of markets in each province."""
    return write_report(
        describe_market_counts(read_quotes(spark, source), template), folder
    )


def price_report_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    template: str = ROUNDED_MEAN_PRICE_TEMPLATE
) -> DataFrame:
    """Write a text report of the mean price of each product in each province."""
    return write_report(
        describe_mean_prices(PRICE_QUOTES.read(spark, data_dir), template), folder
    )
