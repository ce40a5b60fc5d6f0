"""Daily trimmed mean prices from the ``price_quotes`` stream.

All state is stored in tables and never expires, so quotes of any age can be counted and deduplicated.
Quote IDs are stored sorted by date, and each batch reads only the IDs for the dates it contains.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.means import (
    TOTALS_MERGE_RULES,
    TOTALS_SCHEMA,
    aggregate_price_totals,
    published_trimmed_means,
)
from quotemill.plans.quality.punctuality import is_on_time
from quotemill.session import small_tasks
from quotemill.sinks.stored_table import WriteId
from quotemill.sources.parsing import QUOTE_FIELDS
from quotemill.sources.selections import deduplicate_quotes, filter_finite_prices
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.streaming.replay import DELIVERY_BYTES, MIN_DELIVERIES, ReplaySpec
from quotemill.streaming.store import StreamStore, create_batch_writer
from quotemill.workspace import materialize, release

_DAY_KEY = ["province", "product", "quote_date"]
_DAY_SCHEMA = "province string, product string, quote_date date"


def follow_daily_means(
    spark: SparkSession,
    inbox: str,
    *,
    store: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain the ``daily_means`` table and route quotes that miss the 72-hour cutoff to ``late_quotes``.

    Each day's row is published immediately and updated as more quotes arrive. Files may arrive in any
    order, and each quote is counted once, no matter how often or how late it is redelivered.
    """
    stream_store = StreamStore(spark, store)
    processed_ids = stream_store.table(
        "counted_quotes", "quote_date date, quote_id bigint"
    )
    totals = stream_store.table("daily_totals", f"{_DAY_SCHEMA}, {TOTALS_SCHEMA}")
    means = stream_store.table(
        "daily_means", f"{_DAY_SCHEMA}, quote_count bigint, avg_price double"
    )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        # On the first batch there are no stored rows to prune, so skip the scan that collects its dates.
        date_filter = (
            _build_date_filter(batch) if processed_ids.exists() else F.lit(True)
        )
        existing_ids = processed_ids.read().filter(date_filter)
        new_quotes = materialize(
            deduplicate_quotes(batch, *_DAY_KEY, "price").join(
                existing_ids, "quote_id", "left_anti"
            )
        )
        totals.upsert(
            aggregate_price_totals(new_quotes, _DAY_KEY),
            [*_DAY_KEY, "exponent"],
            TOTALS_MERGE_RULES,
            write_id,
        )
        # Recompute means for the keys just written. The mean sums its totals, so they need not be merged first.
        earlier_totals, latest_totals = (
            df.filter(date_filter) for df in totals.read_apart()
        )
        affected_totals = latest_totals.unionByName(
            earlier_totals.join(latest_totals, _DAY_KEY, "left_semi")
        )
        updated_means = published_trimmed_means(affected_totals, _DAY_KEY).select(
            *_DAY_KEY, "quote_count", "avg_price"
        )
        means.upsert(updated_means, _DAY_KEY, step=write_id)
        # Write the IDs last: if the job fails earlier, the retried batch treats the same quotes as new.
        processed_ids.append(
            new_quotes.select("quote_date", "quote_id").sortWithinPartitions(
                "quote_date"
            ),
            write_id,
        )
        release(new_quotes)

    quotes = PRICE_QUOTES.stream(spark, inbox, batch_bytes)
    on_time_quotes = filter_finite_prices(
        quotes.filter(is_on_time()), "province", "product"
    )
    dated_quotes = on_time_quotes.withColumn(
        "quote_date", F.col("quoted_at").cast("date")
    ).select("quote_id", *_DAY_KEY, "price")
    stream_store.run(
        every,
        daily_means=create_batch_writer(
            dated_quotes, process_batch, totals, means, processed_ids
        ),
        late_quotes=quotes.filter(~is_on_time())
        .writeStream.format("parquet")
        .option("path", stream_store.path("late_quotes")),
    )
    return means.read()


def _build_date_filter(batch: DataFrame) -> Column:
    """Build a filter on the batch's dates, as literals for Parquet pushdown. One value per day keeps the list small."""
    epoch_days = batch.agg(F.collect_set(F.unix_date("quote_date"))).first()[0]
    return F.col("quote_date").isin(
        [F.expr(f"date_from_unix_date({day})") for day in epoch_days]
    )


def stream_daily_trimmed_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    delivery_bytes: int = DELIVERY_BYTES,
) -> DataFrame:
    """Replay the quotes into daily trimmed mean prices, counting each on-time quote once."""
    # Late quotes are written out as full records, so this job needs every column.
    columns = ["quote_id", *QUOTE_FIELDS, "quoted_at", "received_at"]
    replay = ReplaySpec(follow_daily_means, PRICE_QUOTES, "received_at", columns)
    # There can be nearly as many means as quotes, so merge their updates in small tasks too.
    with small_tasks(spark):
        return materialize(
            replay.run(spark, data_dir, store, deliveries, delivery_bytes)
        )
