"""Model the expected price of a product for a given market and month.

The log price is a sum of effects. They are fitted sequentially, each on the residuals of the previous
ones, and are shrunk towards zero where data is sparse. Effects not seen in training default to
zero, so a new market or month falls back to the product's baseline price.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import is_valid_price, price_from_log, clamp
from quotemill.functions.times import month_start
from quotemill.operators.joins import Lookup
from quotemill.sources.selections import (
    LISTING_KEY,
    MARKET_KEY,
    filter_not_null,
    deduplicate_quotes,
    filter_price_observations,
)
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize

# The grouping key of each effect, and the pseudo-count that shrinks it towards zero.
_EFFECTS = ((MARKET_KEY, 3.0), (["product", "month"], 0.5), (LISTING_KEY, 0.5))
# Log price residuals are clipped to this magnitude to limit the influence of unit errors.
_MAX_RESIDUAL = 0.5
_HELD_OUT_DAY_STEP = 5


@dataclass(frozen=True)
class PriceModel:
    """An additive model made of each product's mean log price and the effect tables that adjust it."""

    base: Lookup
    effects: tuple[Lookup, ...] = ()

    @classmethod
    def fit(cls, quotes: DataFrame) -> "PriceModel":
        """Fit the model on the valid prices in ``quotes``, weighting each (listing, month) equally."""
        monthly_prices = materialize(
            deduplicate_quotes(
                _with_month(filter_price_observations(quotes)),
                *LISTING_KEY,
                "month",
                "price"
            )
            .groupBy(*LISTING_KEY, "month")
            .agg(F.avg(F.log("price")).alias("log_price"))
        )
        model = cls(
            Lookup.of(
                monthly_prices.groupBy("product").agg(
                    F.avg("log_price").alias("log_estimate")
                ),
                ["product"],
            )
        )
        clipped_residual = clamp(
            F.col("log_price") - F.col("log_estimate"), _MAX_RESIDUAL
        )
        for key, shrinkage in _EFFECTS:
            effect = (F.sum(clipped_residual) / (F.count("*") + shrinkage)).alias(
                "effect"
            )
            effect_lookup = Lookup.of(
                model._with_log_estimate(monthly_prices).groupBy(*key).agg(effect), key
            )
            model = cls(model.base, (*model.effects, effect_lookup))
        return model

    def predict(self, quotes: DataFrame) -> DataFrame:
        """Add an ``expected_price`` column. Quotes for products with no price in the training data are dropped."""
        join_key = [*LISTING_KEY, "month"]
        quotes_with_month = _with_month(quotes)
        predictions = Lookup.of(
            self._with_log_estimate(quotes_with_month.select(*join_key).distinct()),
            join_key,
        ).join(quotes_with_month)
        return predictions.select(
            *quotes.columns,
            price_from_log(F.col("log_estimate")).alias("expected_price")
        )

    def _with_log_estimate(self, df: DataFrame) -> DataFrame:
        df = self.base.join(df)
        for effect in self.effects:
            adjusted_estimate = F.col("log_estimate") + F.coalesce("effect", F.lit(0.0))
            df = (
                effect.join(df, "left")
                .withColumn("log_estimate", adjusted_estimate)
                .drop("effect")
            )
        return df


def estimate_unseen_prices(quotes: DataFrame, is_held_out: Column) -> DataFrame:
    """Train without the held-out quotes, then predict prices for them and for quotes without a valid price."""
    valid_price = F.when(is_valid_price(F.col("price")), F.col("price"))
    keyed_quotes = filter_not_null(quotes, *LISTING_KEY, "quoted_at")
    quotes_to_predict = keyed_quotes.withColumn("price", valid_price).filter(
        is_held_out | F.col("price").isNull()
    )
    predictions = PriceModel.fit(keyed_quotes.filter(~is_held_out)).predict(
        deduplicate_quotes(quotes_to_predict, *LISTING_KEY, "quoted_at", "price")
    )
    return predictions.select("quote_id", "product", "price", "expected_price")


def _with_month(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("month", month_start(F.col("quoted_at")))


def expected_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, and predict a holdout set of every fifth day of the month for evaluation."""
    is_held_out = F.dayofmonth("quoted_at") % _HELD_OUT_DAY_STEP == 0
    return estimate_unseen_prices(PRICE_QUOTES.read(spark, data_dir), is_held_out)
