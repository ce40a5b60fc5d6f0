"""Live tables over the ``price_quotes`` stream whose results are independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.ranking import top_n_per_group
from quotemill.plans.pricing.current import get_latest_quotes
from quotemill.session import tasks_for_rows
from quotemill.sinks.stored_table import WriteId
from quotemill.sources.selections import LISTING_KEY, MARKET_KEY, filter_not_null
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.streaming.replay import DELIVERY_BYTES, MIN_DELIVERIES, ReplaySpec
from quotemill.streaming.sightings import count_occurrences
from quotemill.streaming.store import StreamStore, create_batch_writer
from quotemill.workspace import materialize

LISTING_QUOTE_COLUMNS = [*LISTING_KEY, "quote_id", "price", "quoted_at"]
LISTING_QUOTE_SCHEMA = "province string, market string, product string, quote_id bigint, price double, quoted_at timestamp_ntz"
_MARKET_VARIETY_SCHEMA = "province string, market string, product_count bigint"
_LEADERBOARD_SCHEMA = "province string, place int, market string, product_count bigint"


def follow_top_markets(
    spark: SparkSession,
    inbox: str,
    *,
    store: str,
    every: str | None = None,
    batch_bytes: int | None = None,
    n: int = 3,
) -> DataFrame:
    """Maintain each province's top ``n`` markets by distinct product count in the ``board`` table.

    New listings increment the counts in the ``market_variety`` table, from which the leaderboard is recomputed.
    """
    stream_store = StreamStore(spark, store)
    product_counts = stream_store.table("market_variety", _MARKET_VARIETY_SCHEMA)
    leaderboard = stream_store.table("board", _LEADERBOARD_SCHEMA)

    def process_batch(occurrences: DataFrame, write_id: WriteId) -> None:
        increments = (
            occurrences.filter("is_new")
            .groupBy(*MARKET_KEY)
            .agg(F.count("*").alias("product_count"))
        )
        product_counts.upsert(
            increments, MARKET_KEY, {"product_count": "sum"}, write_id
        )
        top_markets = top_n_per_group(
            product_counts.read(), ["province"], [F.desc("product_count"), "market"], n
        )
        leaderboard.replace(
            top_markets.select("province", "place", "market", "product_count"), write_id
        )

    listings = filter_not_null(
        PRICE_QUOTES.stream(spark, inbox, batch_bytes), *LISTING_KEY
    ).select(*LISTING_KEY)
    stream_store.run(
        every,
        board=create_batch_writer(
            count_occurrences(listings), process_batch, product_counts, leaderboard
        ),
    )
    return leaderboard.read()


def follow_latest_prices(
    spark: SparkSession,
    inbox: str,
    *,
    store: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain each listing's latest quote by ``quoted_at`` in the ``latest_prices`` table."""
    stream_store = StreamStore(spark, store)
    prices = stream_store.table("latest_prices", LISTING_QUOTE_SCHEMA)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        prices.upsert(
            get_latest_quotes(batch),
            LISTING_KEY,
            step=write_id,
            newest_by=["quoted_at", "quote_id"],
        )

    quotes = PRICE_QUOTES.stream(spark, inbox, batch_bytes).select(
        *LISTING_QUOTE_COLUMNS
    )
    stream_store.run(
        every, latest_prices=create_batch_writer(quotes, process_batch, prices)
    )
    return prices.read()


def stream_top_markets(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    delivery_bytes: int = DELIVERY_BYTES,
) -> DataFrame:
    """Replay the quotes into a live leaderboard of the markets with the most distinct products."""
    replay = ReplaySpec(follow_top_markets, PRICE_QUOTES, "received_at", LISTING_KEY)
    return replay.run(spark, data_dir, store, deliveries, delivery_bytes)


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    delivery_bytes: int = DELIVERY_BYTES,
) -> DataFrame:
    """Replay the quotes into a table of current prices. Late-arriving quotes never overwrite newer ones."""
    replay = ReplaySpec(
        follow_latest_prices, PRICE_QUOTES, "received_at", LISTING_QUOTE_COLUMNS
    )
    prices = replay.run(spark, data_dir, store, deliveries, delivery_bytes)
    # Reading the table sorts the updates from all batches, which can be up to one row per quote.
    with tasks_for_rows(spark, PRICE_QUOTES.read(spark, data_dir).count()):
        return materialize(prices)
