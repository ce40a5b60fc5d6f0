"""Forecast weekly prices from each product's annual seasonality and recent level.

Seasonality is one sine and one cosine term fitted to the log of the weekly medians by ridge regression. The
level is an exponentially weighted mean of the residuals. Both are derived from weighted sums, so all
products are fitted in one aggregation.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import price_from_log
from quotemill.functions.times import week_start
from quotemill.operators.medians import build_histogram, compute_lower_median
from quotemill.sources.selections import filter_usable_prices
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize

_DAYS_PER_YEAR = 365.25
_MIN_HISTORY_WEEKS = 8
_RIDGE = 1.0
# A week's weight in the level is multiplied by this factor for each more recent observed week.
_LEVEL_DECAY_RATE = 0.7
# The quote count at which a weekly median gets half the full weight.
_HALF_WEIGHT_QUOTES = 2
# The number of weeks on each side of the centered rolling median that a week is compared with.
_NEIGHBOURS = 2
# A one-step price change by this factor is treated as equally likely to be a jump or drift.
_JUMP_FACTOR = 2


def forecast_prices(quotes: DataFrame, origin: date, weeks: int = 4) -> DataFrame:
    """Return each product's forecast and actual median price for ``weeks`` weeks from ``origin``, a Monday.

    Only quotes before ``origin`` are used for training, and a product needs at least eight weeks of history.
    """
    if origin.weekday() != 0 or weeks < 1:
        raise ValueError("a forecast starts on a Monday and covers at least one week")
    key = ["product", "week_start"]
    valid_quotes = filter_usable_prices(quotes, "product", "quoted_at").withColumn(
        "week_start", week_start(F.col("quoted_at"))
    )
    weekly_medians = materialize(
        compute_lower_median(build_histogram(valid_quotes, key, "price"), key, "price")
    )

    forecast_weeks = F.lit([origin + timedelta(weeks=week) for week in range(weeks)])
    sine, cosine = _build_fourier_terms(F.col("week_start"))
    forecast = price_from_log(
        F.col("level") + F.col("sine_size") * sine + F.col("cosine_size") * cosine
    )
    return (
        _fit_seasonal_model(
            _build_weighted_history(weekly_medians.filter(F.col("week_start") < origin))
        )
        .withColumn("week_start", F.explode(forecast_weeks))
        .join(weekly_medians, key, "left")
        .select(
            *key,
            F.col("median").alias("actual_price"),
            forecast.alias("forecast_price")
        )
    )


def _build_fourier_terms(day: Column) -> tuple[Column, Column]:
    angle = F.unix_date(day) * (2 * math.pi / _DAYS_PER_YEAR)
    return F.sin(angle), F.cos(angle)


def _build_weighted_history(weekly_medians: DataFrame) -> DataFrame:
    """Return the weekly rows of products with enough history, with regression and recency weights.

    Outlier weeks, such as unit errors, are downweighted. If the neighboring weeks move too, the change is a
    level shift: earlier weeks are adjusted to the new level so that the shift is not fitted as seasonality.
    """
    product_window = Window.partitionBy("product")
    recency_window = product_window.orderBy(F.desc("week_start"))
    sine, cosine = _build_fourier_terms(F.col("week_start"))
    rolling_median = F.percentile_approx("log_price", 0.5).over(
        recency_window.rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    )
    step = F.coalesce(F.lag("usual").over(recency_window) - F.col("usual"), F.lit(0.0))
    level_adjustment = F.sum(
        F.col("step") * (1 - _compute_drift_weight(F.col("step")))
    ).over(recency_window)
    weight = (
        F.col("count")
        / (F.col("count") + _HALF_WEIGHT_QUOTES)
        * _compute_drift_weight(F.col("log_price") - F.col("usual"))
    )
    decay = F.pow(_LEVEL_DECAY_RATE, F.row_number().over(recency_window))
    return (
        weekly_medians.withColumn("log_price", F.log("median"))
        .withColumns(
            {"weeks": F.count("*").over(product_window), "usual": rolling_median}
        )
        .filter(F.col("weeks") >= _MIN_HISTORY_WEEKS)
        .withColumns(
            {
                "step": step,
                "sine": sine,
                "cosine": cosine,
                "weight": weight,
                "recent_weight": weight * decay,
            }
        )
        .withColumn("log_price", F.col("log_price") + level_adjustment)
    )


def _compute_drift_weight(log_change: Column) -> Column:
    """Return a weight near 1 for changes well below the jump factor, and near (but never) 0 for those well above it."""
    return 1 / (1 + F.pow(log_change / math.log(_JUMP_FACTOR), 6))


def _fit_seasonal_model(history: DataFrame) -> DataFrame:
    """Fit each product's seasonal coefficients (``sine_size`` and ``cosine_size``) and ``level``."""

    def sum_centered_products(x_column: str, y_column: str) -> Column:
        weight = F.col("weight")
        x = F.col(x_column)
        y = F.col(y_column)
        return F.sum(weight * x * y) - F.sum(weight * x) * F.sum(weight * y) / F.sum(
            weight
        )

    def compute_ewma(column: str) -> Column:
        return F.sum(F.col("recent_weight") * F.col(column)) / F.sum("recent_weight")

    sin_sin = sum_centered_products("sine", "sine") + _RIDGE
    cos_cos = sum_centered_products("cosine", "cosine") + _RIDGE
    sin_cos = sum_centered_products("sine", "cosine")
    sin_price = sum_centered_products("sine", "log_price")
    cos_price = sum_centered_products("cosine", "log_price")
    determinant = sin_sin * cos_cos - sin_cos * sin_cos
    sine_coef = (sin_price * cos_cos - cos_price * sin_cos) / determinant
    cosine_coef = (cos_price * sin_sin - sin_price * sin_cos) / determinant
    level = (
        compute_ewma("log_price")
        - sine_coef * compute_ewma("sine")
        - cosine_coef * compute_ewma("cosine")
    )
    return history.groupBy("product").agg(
        sine_coef.alias("sine_size"),
        cosine_coef.alias("cosine_size"),
        level.alias("level"),
    )


def weekly_price_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = date(2024, 11, 4),
    weeks: int = 4
) -> DataFrame:
    """Forecast each product's weekly national price, alongside the actual price where available."""
    return forecast_prices(PRICE_QUOTES.read(spark, data_dir), origin, weeks)
