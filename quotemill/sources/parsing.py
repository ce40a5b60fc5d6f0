"""Parse raw lines into typed quotes and provinces."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import parse_price
from quotemill.functions.tokens import first_token, split_on_tabs, split_on_white_space
from quotemill.sources.lines import read_province_lines, read_quote_lines

# The fields of a quote line, in order. The meaning of "extra" is defined by the sender.
QUOTE_FIELDS = ("product", "price", "extra", "market", "province", "city")


class BadPriceError(ValueError):
    """Raised in strict mode when a quote's price is not a finite decimal number."""


def with_tokens(
    lines: DataFrame, tokenizer: Callable[[Column], Column] = split_on_white_space
) -> DataFrame:
    """Split ``line`` into a ``tokens`` array column.

    Exploding a single-element array leaves the rows unchanged, but stops the optimizer from inlining
    the split, by far the most expensive step, into every downstream filter.
    """
    return lines.withColumn("tokens", F.explode(F.array(tokenizer(F.col("line")))))


def get_token(field: str) -> Column:
    """Return the element of ``tokens`` for ``field``, or null if the line is too short."""
    return F.get("tokens", QUOTE_FIELDS.index(field))


def has_all_fields() -> Column:
    """Return a predicate matching well-formed quote lines, which have exactly one token per field."""
    return F.size("tokens") == len(QUOTE_FIELDS)


def parse_quotes(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line of six whitespace-separated tokens into a quote, with the ``keep`` columns first.

    Duplicate lines are preserved. Quotes with an unparseable price are kept with a null price.
    """
    return _to_typed_quotes(with_tokens(lines), keep)


def parse_tab_quotes(lines: DataFrame) -> DataFrame:
    """Parse each *distinct* line of six tab-separated fields into a quote."""
    return _to_typed_quotes(
        with_tokens(lines.select("line").distinct(), split_on_tabs), keep=()
    )


def parse_provinces(lines: DataFrame) -> DataFrame:
    """Extract the province name from each line, without validation or deduplication."""
    return lines.select(first_token(F.col("line")).alias("province"))


def _to_typed_quotes(tokenized: DataFrame, keep: Sequence[str]) -> DataFrame:
    fields = {field: get_token(field) for field in QUOTE_FIELDS} | {
        "price": parse_price(get_token("price"))
    }
    return tokenized.filter(has_all_fields()).select(
        *keep, *(value.alias(name) for name, value in fields.items())
    )


def filter_lines_containing(lines: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Return the lines that contain any of ``substrings``, or all lines if none are given.

    Use this as a prefilter when a job needs a single province or product: a substring search is much
    cheaper than splitting the line. The caller must still filter on the parsed field.
    """
    if not substrings:
        return lines
    return lines.filter(
        reduce(
            operator.or_,
            (F.col("line").contains(substring) for substring in substrings),
        )
    )


def require_prices(quotes: DataFrame) -> DataFrame:
    """Return ``quotes`` unchanged, or raise :class:`BadPriceError` if any price is null."""
    invalid_quote = quotes.filter(F.col("price").isNull()).first()
    if invalid_quote is not None:
        raise BadPriceError(
            f"unreadable price for {invalid_quote.product!r} at {invalid_quote.market!r} in {invalid_quote.province!r}"
        )
    return quotes


def read_quotes(
    spark: SparkSession,
    source: str,
    *,
    mentioning: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read quotes from ``source``, optionally keeping only lines that contain a string in ``mentioning``.

    With ``strict``, the entire source is validated eagerly and any invalid price raises :class:`BadPriceError`.
    """
    lines = read_quote_lines(spark, source)
    if strict:
        require_prices(parse_quotes(lines))
    return parse_quotes(filter_lines_containing(lines, mentioning))


def read_provinces(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse the province list from ``source``, one row per line."""
    return parse_provinces(read_province_lines(spark, source))
