"""Current prices and weekly point-in-time snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.times import time_id_sort_key
from quotemill.sources.selections import LISTING_KEY, filter_price_observations
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize_and_measure


def with_recency(quotes: DataFrame) -> DataFrame:
    """Filter to price observations and add a ``recency`` sort key that orders by ``quoted_at``, then ``quote_id``."""
    return filter_price_observations(quotes).withColumn(
        "recency", time_id_sort_key(F.col("quoted_at"), F.col("quote_id"))
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each listing. Also supports streaming DataFrames."""
    latest_cols = [
        F.max_by(column, "recency").alias(column) for column in ("quote_id", "price")
    ]
    return (
        with_recency(quotes)
        .groupBy(*LISTING_KEY)
        .agg(*latest_cols, F.max("quoted_at").alias("quoted_at"))
    )


def build_weekly_snapshots(quotes: DataFrame, weeks_valid: int = 4) -> DataFrame:
    """Compute the count, minimum, mean and maximum of each product's active prices as of every Monday 00:00.

    A listing's latest quote is active while it is less than ``weeks_valid`` weeks old. To avoid a calendar
    join, the last quote before each Monday is exploded into one row per snapshot that it covers.
    """
    if weeks_valid < 1:
        raise ValueError("a quote must stand for at least one week")
    first_snapshot_date = F.next_day(
        (F.col("quoted_at") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), "Monday"
    )
    superseded_on = F.lead("first_board").over(
        Window.partitionBy(*LISTING_KEY).orderBy("first_board")
    )
    weeks_active = F.least(
        F.lit(weeks_valid), (F.datediff(superseded_on, "first_board") / 7).cast("int")
    )
    snapshots, metrics = materialize_and_measure(
        with_recency(quotes)
        .groupBy(*LISTING_KEY, first_snapshot_date.alias("first_board"))
        .agg(
            F.max_by("price", "recency").alias("price"),
            F.max("quoted_at").alias("quoted_at"),
        )
        .withColumn("weeks_standing", weeks_active)
        .withColumn(
            "week", F.explode(F.sequence(F.lit(0), F.col("weeks_standing") - 1))
        )
        .groupBy(
            "product", F.date_add("first_board", 7 * F.col("week")).alias("board_date")
        )
        .agg(
            F.count("*").alias("market_count"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
            F.max("quoted_at").alias("quoted_at"),
        ),
        last_day=F.max("quoted_at").cast("date"),
    )
    return snapshots.filter(F.col("board_date") <= F.lit(metrics["last_day"])).drop(
        "quoted_at"
    )


def weekly_price_board(
    spark: SparkSession, data_dir: str, *, weeks_valid: int = 4
) -> DataFrame:
    """Build a price snapshot for every Monday, weighting markets equally regardless of reporting frequency."""
    return build_weekly_snapshots(PRICE_QUOTES.read(spark, data_dir), weeks_valid)
