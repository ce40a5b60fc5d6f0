"""Estimate the probability that a quote will be corrected or withdrawn.

The model uses two features: the price's deviation from the product baseline, and the market's
correction history. The first gives a base rate. The second scales its odds by the ratio of the
market's observed corrections to the number expected from its prices.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import is_finite, clamp
from quotemill.functions.times import timestamp_ntz_literal
from quotemill.operators.joins import Lookup
from quotemill.plans.upkeep.changes import is_valid_change_kind
from quotemill.sources.selections import (
    LISTING_KEY,
    MARKET_KEY,
    deduplicate_quotes,
    filter_usable_prices,
)
from quotemill.sources.tables import PRICE_QUOTES, QUOTE_CHANGES
from quotemill.workspace import materialize_and_measure

# Prices are bucketed into grades by deviation from the product baseline. This is the bucket width in log price.
_GRADE_STEP = 0.25
_MAX_GRADE = 8
# Pseudo-count of quotes used to smooth each grade's rate towards the overall rate.
_PRIOR_QUOTES = 10
# Pseudo-count added to both observed and expected corrections to smooth each market's factor towards 1.
_PRIOR_CORRECTIONS = 1.5


def score_new_quotes(quotes: DataFrame, changes: DataFrame, cut_off: date) -> DataFrame:
    """Return a ``score`` from 0 to 1 and a ``changed`` label for each quote received on or after ``cut_off``.

    The model is fitted only on quotes received, and changes made, before ``cut_off``.
    """
    is_before_cut_off = F.col("received_at") < timestamp_ntz_literal(cut_off)
    train_quotes = quotes.filter(is_before_cut_off)
    train_changes = changes.filter(F.col("changed_at") < timestamp_ntz_literal(cut_off))
    baseline_prices = _build_baseline_price_lookup(train_quotes)
    history, metrics = materialize_and_measure(
        _build_examples(train_quotes, train_changes, baseline_prices)
        .groupBy(*MARKET_KEY, "grade")
        .agg(F.count("*").alias("quotes"), F.count_if("changed").alias("corrections")),
        quotes=F.sum("quotes"),
        corrections=F.sum("corrections"),
    )
    overall_rate = ((metrics["corrections"] or 0) + 1) / ((metrics["quotes"] or 0) + 2)
    grade_rates = _compute_grade_rates(history, overall_rate)
    market_factors = _compute_market_factors(grade_rates.join(history))

    rate = F.coalesce("rate", F.lit(overall_rate))
    odds = rate / (1 - rate) * F.coalesce("factor", F.lit(1.0))
    new_quotes = market_factors.join(
        grade_rates.join(
            _build_examples(
                quotes.filter(~is_before_cut_off), changes, baseline_prices
            ),
            "left",
        ),
        "left",
    )
    return new_quotes.select("quote_id", "changed", (odds / (1 + odds)).alias("score"))


def _build_baseline_price_lookup(quotes: DataFrame) -> Lookup:
    baselines = (
        filter_usable_prices(quotes, "product")
        .groupBy("product")
        .agg(F.avg(F.log("price")).alias("usual_log_price"))
    )
    return Lookup.of(baselines, ["product"])


def _build_examples(
    quotes: DataFrame, changes: DataFrame, baseline_prices: Lookup
) -> DataFrame:
    """Return deduplicated quotes with their market, price ``grade`` and ``changed`` label."""
    graded_quotes = baseline_prices.join(
        quotes.select("quote_id", *LISTING_KEY, "price"), "left"
    ).withColumn("grade", _grade_price())
    changed_ids = (
        changes.filter(is_valid_change_kind())
        .select("quote_id")
        .distinct()
        .withColumn("changed", F.lit(True))
    )
    return (
        deduplicate_quotes(graded_quotes, *MARKET_KEY, "grade")
        .join(changed_ids, "quote_id", "left")
        .fillna(False, ["changed"])
    )


def _grade_price() -> Column:
    price = F.col("price")
    bucket = F.rint((F.log(price) - F.col("usual_log_price")) / _GRADE_STEP).cast("int")
    return (
        F.when(price.isNull(), "missing")
        .when(~is_finite(price), "not finite")
        .when(price <= 0, "not positive")
        .when(F.col("usual_log_price").isNull(), "new product")
        .otherwise(clamp(bucket, _MAX_GRADE).cast("string"))
    )


def _compute_grade_rates(history: DataFrame, overall_rate: float) -> Lookup:
    rate = (F.sum("corrections") + _PRIOR_QUOTES * overall_rate) / (
        F.sum("quotes") + _PRIOR_QUOTES
    )
    return Lookup.of(history.groupBy("grade").agg(rate.alias("rate")), ["grade"])


def _compute_market_factors(history_with_rates: DataFrame) -> Lookup:
    expected_corrections = F.sum(F.col("quotes") * F.col("rate"))
    factor = (F.sum("corrections") + _PRIOR_CORRECTIONS) / (
        expected_corrections + _PRIOR_CORRECTIONS
    )
    return Lookup.of(
        history_with_rates.groupBy(*MARKET_KEY).agg(factor.alias("factor")), MARKET_KEY
    )


def suspect_quote_scores(
    spark: SparkSession, data_dir: str, *, cut_off: date = date(2024, 10, 1)
) -> DataFrame:
    """Score new quotes by their risk of correction or withdrawal, to prioritise them for review."""
    return score_new_quotes(
        PRICE_QUOTES.read(spark, data_dir), QUOTE_CHANGES.read(spark, data_dir), cut_off
    )
