"""Market counts deduplicated for name aliases and republished quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import normalize_province
from quotemill.operators.coincidence_groups import find_coincidence_groups
from quotemill.operators.joins import Lookup
from quotemill.plans.assortment.likeness import MIN_MIRRORED_PRODUCTS, to_price_claims
from quotemill.plans.quality.market_matching import match_names
from quotemill.session import tasks_for_rows
from quotemill.sources.selections import LISTING_KEY, MARKET_KEY
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize


def count_independent_markets(quotes: DataFrame) -> DataFrame:
    """Count the raw market names, resolved markets and independent sources per normalized province.

    Markets that mirror each other form one source, which is counted in every province where it has a market.
    """
    market_id = F.xxhash64("matched_province", "matched_market").alias("member")
    normalized_province = normalize_province(F.col("matched_province")).alias("area")
    with tasks_for_rows(quotes.sparkSession, quotes.count()):
        market_lookup = Lookup.of(
            match_names(quotes).select(*MARKET_KEY, market_id, normalized_province),
            MARKET_KEY,
        )
        price_claims = materialize(
            to_price_claims(
                market_lookup.join(quotes.select(*LISTING_KEY, "price", "quoted_at")),
                F.col("member"),
            )
        )
    return (
        market_lookup.table.groupBy("area", "member")
        .count()
        .join(
            find_coincidence_groups(price_claims, MIN_MIRRORED_PRODUCTS),
            "member",
            "left",
        )
        .groupBy(F.col("area").alias("province"))
        .agg(
            F.sum("count").alias("name_count"),
            F.count("*").alias("market_count"),
            F.count_distinct(F.coalesce("group", "member")).alias("source_count"),
        )
    )


def independent_markets_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each province's markets are independent price sources."""
    return count_independent_markets(PRICE_QUOTES.read(spark, data_dir))
