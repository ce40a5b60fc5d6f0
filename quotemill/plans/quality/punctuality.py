"""Timeliness metrics for each market's quote deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import epoch_micros
from quotemill.sources.selections import MARKET_KEY, filter_not_null
from quotemill.sources.tables import PRICE_QUOTES

_MICROS_PER_HOUR = 3_600_000_000


def is_on_time() -> Column:
    """Check whether a quote was received within 72 hours after ``quoted_at``. The result is never null."""
    deadline = F.col("quoted_at") + F.expr("INTERVAL 72 HOURS")
    return F.coalesce(
        F.col("received_at").between(F.col("quoted_at"), deadline), F.lit(False)
    )


def measure_timeliness(quotes: DataFrame) -> DataFrame:
    """Compute each market's quote counts (total, undated, early, on time, late), maximum delay and redeliveries."""
    delay_hours = (
        epoch_micros(F.col("received_at")) - epoch_micros(F.col("quoted_at"))
    ) / _MICROS_PER_HOUR
    return (
        filter_not_null(quotes, *MARKET_KEY)
        .groupBy("quote_id", *MARKET_KEY, "quoted_at", "received_at")
        .agg(F.count("*").alias("deliveries"))
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("quote_count"),
            F.count_if(delay_hours.isNull()).alias("undated_count"),
            F.count_if(delay_hours < 0).alias("early_count"),
            F.count_if(is_on_time()).alias("on_time_count"),
            F.count_if((delay_hours > 0) & ~is_on_time()).alias("late_count"),
            F.max(delay_hours).alias("max_delay_hours"),
            F.sum(F.col("deliveries") - 1).alias("redelivery_count"),
        )
    )


def market_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which markets have quotes excluded from the daily means for being late, early or undated."""
    return measure_timeliness(PRICE_QUOTES.read(spark, data_dir))
