"""Price trends. Quotes are pre-aggregated by day or month before window functions are applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.means import aggregate_price_totals, unrounded_trimmed_means
from quotemill.plans.pricing.current import with_recency
from quotemill.sources.selections import (
    LISTING_KEY,
    deduplicate_quotes,
    filter_price_observations,
    filter_usable_prices,
)
from quotemill.sources.tables import PRICE_QUOTES


def track_daily_prices(quotes: DataFrame) -> DataFrame:
    """Compute each product's daily trimmed mean, its seven-calendar-day moving average and its day-over-day ratio."""
    product_window = Window.partitionBy("product").orderBy(F.unix_date("quote_date"))
    quotes_with_date = filter_usable_prices(quotes, "product", "quoted_at").withColumn(
        "quote_date", F.col("quoted_at").cast("date")
    )
    group_cols = ["product", "quote_date"]
    means = unrounded_trimmed_means(
        aggregate_price_totals(
            deduplicate_quotes(quotes_with_date, *group_cols, "price"), group_cols
        ),
        group_cols,
    )
    # Divide by 8 before averaging so that the sum of seven very large doubles cannot overflow.
    moving_avg = (
        F.avg(F.col("day_price") / 8).over(product_window.rangeBetween(-6, 0)) * 8
    )
    day_ratio = F.try_divide(
        "day_price", F.max("day_price").over(product_window.rangeBetween(-1, -1))
    )
    daily_prices = means.select(
        *group_cols, "quote_count", F.col("avg_price").alias("day_price")
    )
    return daily_prices.withColumns({"week_price": moving_avg, "day_ratio": day_ratio})


def measure_volatility(quotes: DataFrame) -> DataFrame:
    """Compute each product's daily volatility, pooling the close-to-close log returns from each market.

    Volatility is ``sqrt(sum of squared log returns / total elapsed days)``. Dividing by elapsed days makes
    markets that report infrequently comparable with those that report daily.
    """
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("day")
    log_return = F.log("close") - F.log("previous_close")
    return (
        with_recency(quotes)
        .groupBy(*LISTING_KEY, F.col("quoted_at").cast("date").alias("day"))
        .agg(F.max_by("price", "recency").alias("close"))
        .withColumns(
            {
                "previous_close": F.lag("close").over(listing_window),
                "previous_day": F.lag("day").over(listing_window),
            }
        )
        .filter(F.col("previous_day").isNotNull())
        .groupBy("product")
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(F.col("close") != F.col("previous_close")).alias("change_count"),
            F.sqrt(
                F.sum(log_return * log_return)
                / F.sum(F.datediff("day", "previous_day"))
            ).alias("volatility"),
        )
    )


def compute_seasonal_indices(quotes: DataFrame, min_months: int = 6) -> DataFrame:
    """Compute the mean ratio of a market's monthly price to its annual level, per product and month of year.

    Each market is compared only with its own baseline, and is included if it has priced the product in at
    least ``min_months`` of the twelve months. All means are geometric.
    """
    listing_window = Window.partitionBy(*LISTING_KEY)
    seasonal_offset = F.col("log_price") - F.avg("log_price").over(listing_window)
    return (
        filter_price_observations(quotes)
        .groupBy(
            *LISTING_KEY,
            F.month(F.col("quoted_at").cast("date")).alias("month_of_year")
        )
        .agg(F.avg(F.log("price")).alias("log_price"))
        .withColumns(
            {"offset": seasonal_offset, "months": F.count("*").over(listing_window)}
        )
        .filter(F.col("months") >= min_months)
        .groupBy("product", "month_of_year")
        .agg(
            F.count("*").alias("market_count"),
            F.exp(F.avg("offset")).alias("price_factor"),
        )
    )


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily national price, with a moving average and the day-over-day change."""
    return track_daily_prices(PRICE_QUOTES.read(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily price volatility."""
    return measure_volatility(PRICE_QUOTES.read(spark, data_dir))


def seasonal_price_profile(
    spark: SparkSession, data_dir: str, *, min_months: int = 6
) -> DataFrame:
    """Report each product's seasonal price index by month of year."""
    return compute_seasonal_indices(PRICE_QUOTES.read(spark, data_dir), min_months)
