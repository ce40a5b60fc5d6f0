"""Business keys and row filters shared across jobs."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import is_finite, is_valid_price

# Market names are not unique across provinces, so a market needs a composite key.
MARKET_KEY = ["province", "market"]
# A listing is one product at one market.
LISTING_KEY = [*MARKET_KEY, "product"]


def filter_not_null(quotes: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return quotes.filter(
        reduce(operator.and_, (F.col(column).isNotNull() for column in columns))
    )


def filter_finite_prices(quotes: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with non-null ``columns`` and a finite price, including zero and negative prices."""
    return filter_not_null(quotes, *columns).filter(is_finite(F.col("price")))


def filter_usable_prices(quotes: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with non-null ``columns`` and a finite, positive price."""
    return filter_not_null(quotes, *columns).filter(is_valid_price(F.col("price")))


def filter_price_observations(quotes: DataFrame) -> DataFrame:
    """Keep rows with a complete listing key, a non-null ``quoted_at`` and a valid price."""
    return filter_usable_prices(quotes, *LISTING_KEY, "quoted_at")


def get_distinct_listings(quotes: DataFrame) -> DataFrame:
    """Return the distinct non-null listing keys, including those quoted without a price."""
    return filter_not_null(quotes, *LISTING_KEY).select(*LISTING_KEY).distinct()


def deduplicate_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Select ``quote_id`` and ``columns``, dropping redelivered quotes.

    Rows with the same ID are duplicates, so ``distinct`` is sufficient, and it deduplicates before the shuffle.
    """
    return quotes.select("quote_id", *columns).distinct()
