"""Market activity over time: assortment changes and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.times import month_start
from quotemill.sources.selections import LISTING_KEY, MARKET_KEY, filter_not_null
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize_and_measure


def count_assortment_changes(quotes: DataFrame) -> DataFrame:
    """Count the products added, kept and dropped for each pair of consecutive months in which a market has quotes."""
    sold_now = F.col("sold_now")
    sold_before = F.col("sold_before")
    monthly_listings = filter_not_null(quotes, *LISTING_KEY, "quoted_at").select(
        *LISTING_KEY, month_start(F.col("quoted_at")).alias("month")
    )
    return (
        monthly_listings.distinct()
        .select(
            *LISTING_KEY,
            F.posexplode(F.array("month", F.add_months("month", 1))).alias(
                "age", "month_start"
            ),
        )
        .groupBy(*LISTING_KEY, "month_start")
        .agg(
            (F.min("age") == 0).alias("sold_now"),
            (F.max("age") == 1).alias("sold_before"),
        )
        .groupBy(*MARKET_KEY, "month_start")
        .agg(
            F.count_if(sold_now & ~sold_before).alias("added_count"),
            F.count_if(sold_now & sold_before).alias("kept_count"),
            F.count_if(sold_before & ~sold_now).alias("dropped_count"),
            (F.bool_or(sold_now) & F.bool_or(sold_before)).alias("open_in_both"),
        )
        .filter("open_in_both")
        .drop("open_in_both")
    )


def find_reporting_gaps(quotes: DataFrame, min_days: int = 14) -> DataFrame:
    """Find gaps of at least ``min_days`` days without quotes, between a market's first quote and the feed's last date.

    The window input is deduplicated to one row per market and date, regardless of quote volume.
    """
    report_days, metrics = materialize_and_measure(
        filter_not_null(quotes, *MARKET_KEY, "quoted_at")
        .select(*MARKET_KEY, F.col("quoted_at").cast("date").alias("day"))
        .distinct(),
        last_day=F.max("day"),
    )
    next_report = F.lead("day").over(Window.partitionBy(*MARKET_KEY).orderBy("day"))
    gap_end = F.coalesce(
        F.date_sub("next_report", 1), F.lit(metrics["last_day"]).cast("date")
    )
    return (
        report_days.withColumn("next_report", next_report)
        .select(
            *MARKET_KEY,
            F.date_add("day", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            F.datediff(gap_end, "day").alias("silent_days"),
            F.col("next_report").isNull().alias("still_silent"),
        )
        .filter(F.col("silent_days") >= min_days)
    )


def monthly_assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in each market's product assortment."""
    return count_assortment_changes(PRICE_QUOTES.read(spark, data_dir))


def market_reporting_gaps(
    spark: SparkSession, data_dir: str, *, min_days: int = 14
) -> DataFrame:
    """Find past and ongoing reporting gaps for each market."""
    return find_reporting_gaps(PRICE_QUOTES.read(spark, data_dir), min_days)
