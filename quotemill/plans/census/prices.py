"""Mean and top price analyses. Quotes without a parseable price are skipped, or fail the job in ``strict`` mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sentences import MEAN_PRICE_TEMPLATE
from quotemill.operators.means import (
    legacy_means,
    aggregate_price_totals,
    published_trimmed_means,
)
from quotemill.plans.census.defaults import NORTH_EAST, SHANXI
from quotemill.plans.census.delivery import RETURN_ONLY, OutputOptions
from quotemill.sources.lines import read_quote_lines
from quotemill.sources.parsing import (
    filter_lines_containing,
    parse_tab_quotes,
    read_quotes,
    require_prices,
)
from quotemill.sources.selections import filter_finite_prices


def legacy_mean_prices(quotes: DataFrame, province: str = SHANXI) -> DataFrame:
    """Compute each product's legacy mean price in ``province``: (sum - min - max) divided by the *full* count.

    This understates prices (10, 10 and 10 give 3.33). It is kept so that existing result tables stay
    comparable; new code should use :func:`compute_trimmed_mean_prices`.
    """
    totals = aggregate_price_totals(
        _filter_priced_quotes(quotes, [province]), ["product"]
    )
    return legacy_means(totals, ["product"]).select("product", "avg_price")


def compute_trimmed_mean_prices(quotes: DataFrame, province: str = SHANXI) -> DataFrame:
    """Compute each product's mean price in ``province``, excluding one highest and one lowest quote."""
    group_key = ["province", "product"]
    totals = aggregate_price_totals(
        _filter_priced_quotes(quotes, [province]), group_key
    )
    return published_trimmed_means(totals, group_key).select(*group_key, "avg_price")


def find_dearest_quotes(
    quotes: DataFrame, provinces: Sequence[str] = NORTH_EAST, k: int = 10
) -> DataFrame:
    """Return the top ``k`` distinct (province, product, price) rows by descending price. Products may repeat."""
    distinct_prices = (
        _filter_priced_quotes(quotes, provinces)
        .select("province", "product", "price")
        .distinct()
    )
    return distinct_prices.orderBy(F.desc("price"), "province", "product").limit(k)


def find_most_expensive_products(
    quotes: DataFrame, provinces: Sequence[str] = NORTH_EAST, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by maximum price across ``provinces``, in descending order."""
    max_prices = (
        _filter_priced_quotes(quotes, provinces)
        .groupBy("product")
        .agg(F.max("price").alias("max_price"))
    )
    return max_prices.orderBy(F.desc("max_price"), "product").limit(k)


def _filter_priced_quotes(quotes: DataFrame, provinces: Sequence[str]) -> DataFrame:
    return filter_finite_prices(
        quotes.filter(F.col("province").isin(list(provinces))), "product"
    )


def mean_price_by_product(
    spark: SparkSession,
    source: str,
    *,
    province: str = SHANXI,
    strict: bool = False,
    delivery: OutputOptions = RETURN_ONLY,
) -> DataFrame:
    """Average one province's prices with the legacy formula, which trims the sum but not the count."""
    quotes = read_quotes(spark, source, mentioning=[province], strict=strict)
    return delivery.send(legacy_mean_prices(quotes, province), "mean_price_by_product")


def trimmed_mean_price(
    spark: SparkSession,
    source: str,
    *,
    province: str = SHANXI,
    strict: bool = False,
    delivery: OutputOptions = RETURN_ONLY,
) -> DataFrame:
    """Compute one province's trimmed mean prices from deduplicated tab-separated lines."""
    lines = read_quote_lines(spark, source)
    if strict:
        require_prices(parse_tab_quotes(lines))
    quotes = parse_tab_quotes(filter_lines_containing(lines, [province]))
    return delivery.send(
        compute_trimmed_mean_prices(quotes, province),
        "trimmed_mean_price",
        MEAN_PRICE_TEMPLATE,
    )


def top_priced_quotes(
    spark: SparkSession,
    source: str,
    *,
    provinces: Sequence[str] = NORTH_EAST,
    k: int = 10,
    strict: bool = False,
    delivery: OutputOptions = RETURN_ONLY,
) -> DataFrame:
    """List the highest quoted prices in a region."""
    quotes = read_quotes(spark, source, mentioning=provinces, strict=strict)
    return delivery.send(find_dearest_quotes(quotes, provinces, k), "top_priced_quotes")


def top_products_by_max_price(
    spark: SparkSession,
    source: str,
    *,
    provinces: Sequence[str] = NORTH_EAST,
    k: int = 10,
    strict: bool = False,
    delivery: OutputOptions = RETURN_ONLY,
) -> DataFrame:
    """List a region's most expensive products, one row per product with its maximum price."""
    quotes = read_quotes(spark, source, mentioning=provinces, strict=strict)
    return delivery.send(
        find_most_expensive_products(quotes, provinces, k), "top_products_by_max_price"
    )
