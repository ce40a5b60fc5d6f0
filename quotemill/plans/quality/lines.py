"""Line-level checks for records that the census would silently drop or parse incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import parse_price
from quotemill.functions.tokens import split_on_tabs
from quotemill.sources.lines import province_source, read_quote_lines
from quotemill.sources.parsing import (
    QUOTE_FIELDS,
    has_all_fields,
    parse_quotes,
    read_provinces,
    get_token,
    with_tokens,
)
from quotemill.sources.selections import MARKET_KEY
from quotemill.workspace import materialize


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with a rejection reason: ``blank``, ``too_few``, ``too_many`` or ``bad_price``."""
    token_count = F.when(F.col("tokens") == F.array(F.lit("")), 0).otherwise(
        F.size("tokens")
    )
    reason = (
        F.when(token_count == 0, "blank")
        .when(token_count < len(QUOTE_FIELDS), "too_few")
        .when(token_count > len(QUOTE_FIELDS), "too_many")
        .when(parse_price(get_token("price")).isNull(), "bad_price")
    )
    return (
        with_tokens(lines)
        .select(
            "line_id",
            "file_name",
            reason.alias("reason"),
            token_count.alias("token_count"),
            "line",
        )
        .filter(F.col("reason").isNotNull())
    )


def compare_parsers(lines: DataFrame) -> DataFrame:
    """Return lines that only one of the whitespace and tab parsers accepts, or that they parse differently."""
    valid_by_spaces = has_all_fields()
    valid_by_tabs = F.size("tab_fields") == len(QUOTE_FIELDS)
    mismatch_type = (
        F.when(valid_by_spaces & ~valid_by_tabs, "space_only")
        .when(valid_by_tabs & ~valid_by_spaces, "tab_only")
        .when(valid_by_tabs & (F.col("tokens") != F.col("tab_fields")), "fields_differ")
    )
    return (
        with_tokens(
            with_tokens(lines, split_on_tabs).withColumnRenamed("tokens", "tab_fields")
        )
        .select("line_id", mismatch_type.alias("verdict"), "line")
        .filter(F.col("verdict").isNotNull())
    )


def find_unlisted_provinces(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the quote count, market count and first line id for each province value missing from ``provinces``."""
    return (
        parse_quotes(lines, keep=["line_id"])
        .groupBy(*MARKET_KEY)
        .agg(F.count("*").alias("quote_count"), F.min("line_id").alias("first_line_id"))
        .groupBy("province")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            F.count("*").alias("market_count"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .join(provinces, "province", "left_anti")
    )


def quarantine_bad_lines(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write invalid lines to a quarantine table, with their source file and rejection reason."""
    return materialize(
        find_invalid_lines(read_quote_lines(spark, source, numbered=True)), target
    )


def reader_disagreements(spark: SparkSession, source: str) -> DataFrame:
    """Report the lines that would be affected by switching between whitespace and tab delimiters."""
    return compare_parsers(read_quote_lines(spark, source, numbered=True))


def unlisted_provinces(
    spark: SparkSession, source: str, *, province_list: str | None = None
) -> DataFrame:
    """Report province values missing from the reference list, such as those from header rows or shifted fields."""
    provinces = read_provinces(spark, province_source(spark, source, province_list))
    return find_unlisted_provinces(
        read_quote_lines(spark, source, numbered=True), provinces
    )
