"""Alerts on sudden price changes in the ``price_quotes`` stream.

State is stored in a table. Each batch is shuffled once to sort the quotes within each listing. Batches can be
heavily skewed toward one listing, so hot listings are split into one-minute buckets and spread across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.times import timestamp_ntz_literal, time_id_sort_key
from quotemill.operators.key_filter import KeyFilter
from quotemill.operators.sequences import with_previous_max
from quotemill.sinks.stored_table import WriteId
from quotemill.sources.selections import LISTING_KEY, filter_price_observations
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.streaming.boards import LISTING_QUOTE_COLUMNS, LISTING_QUOTE_SCHEMA
from quotemill.streaming.replay import DELIVERY_BYTES, MIN_DELIVERIES, ReplaySpec
from quotemill.streaming.store import StreamStore, create_batch_writer
from quotemill.workspace import materialize, release

_ALERTS_SCHEMA = (
    "quote_id bigint, province string, market string, product string, quoted_at timestamp_ntz, "
    "previous_price double, price double, direction string"
)
_MIN_ARRIVAL_TIME = "0001-01-01"
_BUSY_LISTING_QUOTES = 1 << 16


def get_first_arrivals(quotes: DataFrame) -> DataFrame:
    """Return the first quote received per listing and ``quoted_at``. Later arrivals cannot affect the result."""
    first_values = [
        F.min_by(column, "arrival").alias(column) for column in ("quote_id", "price")
    ]
    return (
        quotes.withColumn(
            "arrival", time_id_sort_key(F.col("received_at"), F.col("quote_id"))
        )
        .groupBy(*LISTING_KEY, "quoted_at")
        .agg(*first_values, F.min("received_at").alias("received_at"))
    )


def find_jumps(first_arrivals: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find quotes from :func:`get_first_arrivals` that raise or lower the price by at least ``factor`` times.

    A quote supersedes the listing's current one if its ``quoted_at`` is later than that of all earlier arrivals.
    """
    with_previous = with_previous_max(
        first_arrivals,
        LISTING_KEY,
        time="received_at",
        tie_break="quote_id",
        score="quoted_at",
        payload="price",
    )
    superseding = with_previous.filter(F.col("quoted_at") > F.col("record.quoted_at"))
    return _to_alerts(
        superseding.withColumn("previous_price", F.col("record.price")), factor
    )


def find_superseding_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that became their listing's current quote, with ``previous_price`` and ``is_current``."""
    arrival_window = Window.partitionBy(*LISTING_KEY).orderBy("received_at", "quote_id")
    previous_max = F.max("quoted_at").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = quotes.withColumn(
        "replaces", F.coalesce(F.col("quoted_at") > previous_max, F.lit(True))
    )
    return flagged.filter("replaces").select(
        *LISTING_QUOTE_COLUMNS,
        F.lag("price").over(arrival_window).alias("previous_price"),
        F.lead("quoted_at").over(arrival_window).isNull().alias("is_current"),
    )


def _classify_jump(factor: float) -> Column:
    price = F.col("price")
    previous_price = F.col("previous_price")
    return F.when(price >= previous_price * factor, "up").when(
        price * factor <= previous_price, "down"
    )


def _to_alerts(superseding: DataFrame, factor: float) -> DataFrame:
    jumps = superseding.withColumn("direction", _classify_jump(factor)).filter(
        F.isnotnull("direction")
    )
    return jumps.select(
        "quote_id", *LISTING_KEY, "quoted_at", "previous_price", "price", "direction"
    )


def follow_price_jumps(
    spark: SparkSession,
    inbox: str,
    *,
    store: str,
    every: str | None = None,
    batch_bytes: int | None = None,
    factor: float = 2.0,
) -> DataFrame:
    """Append to the ``alerts`` table whenever a listing's price changes by ``factor`` or more.

    Quotes are sorted by arrival time within each batch. Set ``batch_bytes`` only if the files arrive in order.
    """
    stream_store = StreamStore(spark, store)
    alerts = stream_store.table("alerts", _ALERTS_SCHEMA)
    current_quotes = stream_store.table("current_quotes", LISTING_QUOTE_SCHEMA)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        listing_counts = materialize(batch.groupBy(*LISTING_KEY).count())
        stored_quotes = current_quotes.read(keys=listing_counts.select(*LISTING_KEY))
        stored_quotes = materialize(
            stored_quotes.withColumn(
                "received_at", timestamp_ntz_literal(_MIN_ARRIVAL_TIME)
            )
        )
        hot_keys = KeyFilter.of(
            listing_counts.filter(F.col("count") > _BUSY_LISTING_QUOTES), LISTING_KEY
        )
        regular_quotes, hot_quotes = hot_keys.split(batch.unionByName(stored_quotes))
        current_or_jumps = materialize(
            find_superseding_quotes(regular_quotes).filter(
                F.col("is_current") | _classify_jump(factor).isNotNull()
            )
        )
        hot_arrivals = get_first_arrivals(hot_quotes)
        # Write alerts first: if the job fails between the writes, the retried batch still sees the old prices.
        alerts.append(
            _to_alerts(current_or_jumps, factor).union(
                find_jumps(hot_arrivals, factor)
            ),
            write_id,
        )
        latest_values = [
            F.max_by(column, "quoted_at").alias(column)
            for column in ("quote_id", "price", "quoted_at")
        ]
        latest_quotes = (
            current_or_jumps.filter("is_current")
            .select(*LISTING_QUOTE_COLUMNS)
            .union(hot_arrivals.groupBy(*LISTING_KEY).agg(*latest_values))
        )
        current_quotes.upsert(latest_quotes, LISTING_KEY, step=write_id)
        release(listing_counts, stored_quotes, current_or_jumps)
        hot_keys.release()

    quotes = filter_price_observations(
        PRICE_QUOTES.stream(spark, inbox, batch_bytes)
    ).select(*LISTING_QUOTE_COLUMNS, "received_at")
    stream_store.run(
        every, alerts=create_batch_writer(quotes, process_batch, alerts, current_quotes)
    )
    return alerts.read()


def stream_price_jumps(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    delivery_bytes: int = DELIVERY_BYTES,
) -> DataFrame:
    """Replay the quotes and raise an alert each time a market doubles or halves a price."""
    replay = ReplaySpec(
        follow_price_jumps,
        PRICE_QUOTES,
        "received_at",
        [*LISTING_QUOTE_COLUMNS, "received_at"],
    )
    return replay.run(spark, data_dir, store, deliveries, delivery_bytes)
