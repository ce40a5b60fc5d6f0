"""Entity resolution for market names within a province.

Names that differ only in character width, case, spacing or punctuation always match, unless the
difference separates two numerals. A name that extends another with extra words (a branch office, a
legal form) matches if their quotes have the same city and largely the same products. A substituted
character or an added number, in digits or Chinese numerals, never produces a match, because that is
how neighbouring markets and the halls of one site are distinguished.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import (
    normalize_with_numeral_separators,
    extract_numerals,
    normalize_name,
    normalize_province,
)
from quotemill.operators.components import connected_components
from quotemill.operators.joins import Lookup, split_join
from quotemill.operators.ranking import most_frequent, top_n_per_group
from quotemill.sources.selections import MARKET_KEY, filter_not_null
from quotemill.sources.tables import PRICE_QUOTES
from quotemill.workspace import materialize


def match_names(quotes: DataFrame, min_overlap: float = 0.6) -> DataFrame:
    """Map each (province, market) to its canonical name, the most quoted spelling of the resolved market.

    ``match`` is ``self`` for the canonical name, ``spelling`` for a spelling variant and ``wording`` for an
    alias. Two aliases must share at least ``min_overlap`` of the smaller of their product sets.
    """
    counts = materialize(
        filter_not_null(quotes, *MARKET_KEY)
        .groupBy(*MARKET_KEY, "city", "product")
        .count()
        .withColumns(
            {
                "area": normalize_province(F.col("province")),
                "form": normalize_with_numeral_separators(F.col("market")),
            }
        )
        .withColumn("name_id", F.xxhash64("area", "form"))
    )
    components = connected_components(_find_name_aliases(counts, min_overlap)).toDF(
        "name_id", "market_id"
    )
    spellings = (
        counts.groupBy(*MARKET_KEY, "name_id")
        .agg(F.sum("count").alias("quote_count"))
        .join(components, "name_id", "left")
        .withColumn("market_id", F.coalesce("market_id", "name_id"))
    )
    spelling = F.struct(*MARKET_KEY, "name_id")
    canonical_names = spellings.groupBy("market_id").agg(
        most_frequent(spelling, "quote_count").alias("best")
    )
    match_type = (
        F.when(spelling == F.col("best"), "self")
        .when(F.col("name_id") == F.col("best.name_id"), "spelling")
        .otherwise("wording")
    )
    return split_join(spellings, canonical_names, ["market_id"]).select(
        *MARKET_KEY,
        F.col("best.province").alias("matched_province"),
        F.col("best.market").alias("matched_market"),
        match_type.alias("match"),
        "quote_count",
    )


def _find_name_aliases(counts: DataFrame, min_overlap: float) -> DataFrame:
    """Return an edge from each alias to its best match among the more frequently quoted names."""
    name_products = (
        filter_not_null(counts, "product").select("name_id", "product").distinct()
    )
    candidates = Lookup.of(
        _find_candidate_pairs(materialize(_build_name_profiles(counts, name_products))),
        ["long_id"],
    )
    matches = materialize(
        candidates.multiply(
            name_products.toDF("long_id", "product"), "long_id", "product"
        )
        .join(
            name_products.toDF("short_id", "product"),
            ["short_id", "product"],
            "left_semi",
        )
        .groupBy("short_id", "long_id", "long_leads", "added")
        .agg((F.count("*") / F.min("size")).alias("overlap"))
        .filter(F.col("overlap") >= min_overlap)
    )
    edge = F.when(F.col("long_leads"), F.array("short_id", "long_id")).otherwise(
        F.array("long_id", "short_id")
    )
    unambiguous_matches = matches.join(
        _find_ambiguous_names(matches), "short_id", "left_anti"
    )
    return unambiguous_matches.groupBy(edge[0].alias("name_id")).agg(
        _select_best_match(edge[1]).alias("other_id")
    )


def _select_best_match(name_id: Column) -> Column:
    return F.max_by(name_id, F.struct("overlap", -F.col("added"), name_id))


def _find_ambiguous_names(matches: DataFrame) -> DataFrame:
    """Find generic names such as "Market" that abbreviate both a more quoted name and one unrelated to it."""
    best_matches = (
        matches.filter("long_leads")
        .groupBy("short_id")
        .agg(_select_best_match(F.col("long_id")).alias("meant_id"))
    )
    other_matches = split_join(matches, best_matches, ["short_id"]).filter(
        "long_id <> meant_id"
    )
    matched_pairs = matches.select(
        F.sort_array(F.array("short_id", "long_id")).alias("pair")
    )
    pairs_to_check = other_matches.select(
        "short_id", F.sort_array(F.array("long_id", "meant_id")).alias("pair")
    )
    return pairs_to_check.join(matched_pairs, "pair", "left_anti").select("short_id")


def _build_name_profiles(counts: DataFrame, name_products: DataFrame) -> DataFrame:
    """Return the product count (``size``), number of ``quotes`` and most frequent ``city`` per name with products."""
    city = F.nullif("city", F.lit("")).alias("city")
    city_counts = counts.groupBy("name_id", "area", "form", city).agg(
        F.sum("count").alias("count")
    )
    most_frequent_city = most_frequent("city", "votes")
    names = (
        city_counts.withColumn(
            "votes", F.when(F.isnotnull("city"), F.col("count")).otherwise(0)
        )
        .groupBy("name_id", "area", "form")
        .agg(
            F.sum("count").alias("quotes"),
            normalize_name(most_frequent_city).alias("city"),
        )
    )
    return names.join(
        name_products.groupBy("name_id").agg(F.count("*").alias("size")), "name_id"
    )


def _find_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Find name pairs where one is a subsequence of the other, with the same numerals and no conflicting city.

    The blocking key is the province and the shorter name's rarest character, which any longer match must contain.
    """
    characters = F.array_distinct(F.regexp_extract_all("form", F.lit("(?s)."), 0))
    inverted_index = profiles.select(
        "name_id", "area", F.explode(characters).alias("char")
    )
    inverted_index = inverted_index.select(
        "name_id", F.xxhash64("area", "char").alias("char")
    )
    char_frequencies = split_join(
        inverted_index, inverted_index.groupBy("char").count(), ["char"]
    )
    rarest_chars = top_n_per_group(
        char_frequencies, ["name_id"], ["count", "char"], 1
    ).filter(F.col("count") > 1)
    blocking_keys = Lookup.of(
        rarest_chars.select("char", F.col("name_id").alias("short_id")), ["char"]
    )
    pairs = (
        blocking_keys.multiply(inverted_index.toDF("long_id", "char"), "long_id")
        .filter("short_id <> long_id")
        .drop("char")
    )
    for side in ("short", "long"):
        side_profiles = profiles.select(
            F.col("name_id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = split_join(pairs, side_profiles, [f"{side}_id"])

    short, long = F.col("short"), F.col("long")
    candidates = pairs.filter(
        F.coalesce(short["city"] == long["city"], F.lit(True))
        & (extract_numerals(short["form"]) == extract_numerals(long["form"]))
        & _is_subsequence(F.split(short["form"], ""), long["form"])
    )
    return candidates.select(
        "short_id",
        "long_id",
        (long["quotes"] > short["quotes"]).alias("long_leads"),
        (F.length(long["form"]) - F.length(short["form"])).alias("added"),
        F.least(short["size"], long["size"]).alias("size"),
    )


def _is_subsequence(characters: Column, text: Column) -> Column:
    """Check whether an array of characters is a subsequence of ``text``, in a single pass over ``text``."""

    def matches_pattern(pattern: Column) -> Column:
        def advance(position: Column, character: Column) -> Column:
            return position + character.eqNullSafe(F.get(pattern, position)).cast("int")

        return F.aggregate(F.split(text, ""), F.lit(0), advance) == F.size(pattern)

    # Bind the array to a lambda argument so that it is evaluated once rather than for every character.
    return F.exists(F.array(characters), matches_pattern)


def match_market_names(
    spark: SparkSession, data_dir: str, *, min_overlap: float = 0.6
) -> DataFrame:
    """Map every market name to its canonical name, so that no market is double-counted."""
    return match_names(PRICE_QUOTES.read(spark, data_dir), min_overlap)
