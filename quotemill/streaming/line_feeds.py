"""Streaming jobs over raw quote lines, read from ``quote_lines`` Parquet files or, with ``text_files``, from text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sinks.stored_table import WriteId
from quotemill.sources.lines import stream_quote_lines
from quotemill.sources.parsing import parse_quotes
from quotemill.sources.selections import LISTING_KEY
from quotemill.sources.tables import QUOTE_LINES
from quotemill.streaming.replay import DELIVERY_BYTES, MIN_DELIVERIES, ReplaySpec
from quotemill.streaming.sightings import count_occurrences
from quotemill.streaming.store import StreamStore, create_batch_writer

_LISTINGS_SCHEMA = (
    "province string, market string, product string, "
    "quote_count bigint, first_landed_at timestamp_ntz, last_landed_at timestamp_ntz"
)
_PROVINCE_COUNTS_SCHEMA = (
    "province string, market_count bigint, product_count bigint, quote_count bigint"
)


def follow_quotes(
    spark: SparkSession,
    inbox: str,
    *,
    store: str,
    every: str | None = None,
    batch_bytes: int | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Parse the lines that land in ``inbox`` and append each quote to the ``quotes`` table exactly once."""
    stream_store = StreamStore(spark, store)
    quotes = parse_quotes(
        stream_quote_lines(spark, inbox, text_files, batch_bytes), keep=["line_id"]
    )
    stream_store.run(
        every,
        quotes=quotes.writeStream.format("parquet").option(
            "path", stream_store.path("quotes")
        ),
    )
    return spark.read.schema(quotes.schema).parquet(stream_store.path("quotes"))


def follow_listings(
    spark: SparkSession,
    inbox: str,
    *,
    store: str,
    every: str | None = None,
    batch_bytes: int | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Incrementally load new files from ``inbox`` into the ``listings`` table. The checkpoint tracks loaded files."""
    stream_store = StreamStore(spark, store)
    listings = stream_store.table("listings", _LISTINGS_SCHEMA)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        listing_stats = batch.groupBy(*LISTING_KEY).agg(
            F.count("*").alias("quote_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        listings.upsert(
            listing_stats,
            LISTING_KEY,
            {"quote_count": "sum", "first_landed_at": "min", "last_landed_at": "max"},
            write_id,
        )

    quotes = parse_quotes(
        stream_quote_lines(spark, inbox, text_files, batch_bytes), keep=["landed_at"]
    )
    stream_store.run(
        every,
        listings=create_batch_writer(
            quotes.select(*LISTING_KEY, "landed_at"), process_batch, listings
        ),
    )
    return listings.read()


def follow_province_counts(
    spark: SparkSession,
    inbox: str,
    *,
    store: str,
    every: str | None = None,
    batch_bytes: int | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Maintain exact counts of markets, products and quotes in the ``province_counts`` table.

    Streaming state tracks each province's market and product names, so a batch counts only the new ones.
    """
    stream_store = StreamStore(spark, store)
    counts = stream_store.table("province_counts", _PROVINCE_COUNTS_SCHEMA)

    def process_batch(occurrences: DataFrame, write_id: WriteId) -> None:
        field, is_new = F.col("field"), F.col("is_new")
        updates = occurrences.groupBy("province").agg(
            F.count_if(is_new & (field == "market")).alias("market_count"),
            F.count_if(is_new & (field == "product")).alias("product_count"),
            F.max(F.when(field == "quote", F.col("times_seen"))).alias("quote_count"),
        )
        counts.upsert(
            updates,
            ["province"],
            {"market_count": "sum", "product_count": "sum"},
            write_id,
        )

    quotes = parse_quotes(
        stream_quote_lines(spark, inbox, text_files, batch_bytes)
    ).withColumn("quote", F.lit("any"))
    unpivoted = quotes.unpivot(
        "province", ["market", "product", "quote"], "field", "name"
    )
    stream_store.run(
        every,
        province_counts=create_batch_writer(
            count_occurrences(unpivoted), process_batch, counts
        ),
    )
    return counts.read()


def stream_ingest_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    delivery_bytes: int = DELIVERY_BYTES,
) -> DataFrame:
    """Replay the archived lines into a typed quote table, writing each quote exactly once."""
    replay = ReplaySpec(follow_quotes, QUOTE_LINES, "landed_at", ["line_id", "line"])
    return replay.run(spark, data_dir, store, deliveries, delivery_bytes)


def incremental_listing_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    delivery_bytes: int = DELIVERY_BYTES,
) -> DataFrame:
    """Build the listings table through incremental loads, each of which reads only the new files."""
    replay = ReplaySpec(
        follow_listings, QUOTE_LINES, "landed_at", ["landed_at", "line"]
    )
    return replay.run(spark, data_dir, store, deliveries, delivery_bytes)


def stream_province_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    delivery_bytes: int = DELIVERY_BYTES,
) -> DataFrame:
    """Replay the archived lines into running counts of each province's markets, products and quotes."""
    replay = ReplaySpec(follow_province_counts, QUOTE_LINES, "landed_at", ["line"])
    return replay.run(spark, data_dir, store, deliveries, delivery_bytes)
