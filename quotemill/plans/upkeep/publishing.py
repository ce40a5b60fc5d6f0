"""Publishing of validated quotes to a clean table, with rejected quotes and their reasons in a quarantine table."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import normalize_name, normalize_province
from quotemill.functions.prices import is_valid_price
from quotemill.operators.joins import Lookup
from quotemill.operators.key_filter import KeyFilter
from quotemill.plans.pricing.summaries import find_outliers
from quotemill.plans.quality.names import find_spelling_variants
from quotemill.plans.upkeep.changes import CONTENT_COLUMNS, apply_changes
from quotemill.session import small_tasks
from quotemill.sinks.stored_table import StoredTable
from quotemill.sources.parsing import read_provinces
from quotemill.sources.selections import LISTING_KEY, deduplicate_quotes
from quotemill.sources.tables import PRICE_QUOTES, QUOTE_CHANGES
from quotemill.workspace import (
    materialize,
    materialize_and_measure,
    release,
    new_scratch_path,
)

CLEAN = "clean"
_DEDUP_KEY = [*LISTING_KEY, "price", "quoted_at"]


def with_canonical_spellings(quotes: DataFrame) -> DataFrame:
    """Replace each product, market and province with its most frequent spelling in ``quotes``."""
    variants = materialize(
        find_spelling_variants(quotes).filter(F.col("spelling") != F.col("preferred"))
    )
    canonicalized = quotes
    for field in LISTING_KEY:
        spellings = variants.filter(F.col("field") == field).select(
            F.col("spelling").alias(field), "preferred"
        )
        joined = Lookup.of(spellings, [field]).join(canonicalized, "left")
        canonicalized = joined.withColumn(field, F.coalesce("preferred", field)).select(
            quotes.columns
        )
    return canonicalized


def with_status(quotes: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add a validation ``status`` to ``quotes``, which must be unique by ``quote_id``.

    The first matching status applies:

    - ``incomplete``: a name or the timestamp is missing.
    - ``bad_price``: the price is not a finite, positive number.
    - ``unlisted_province``: the province is not in ``provinces``.
    - ``duplicate``: a quote with a lower ID has the same names, price and timestamp.
    - ``outlier``: the price is far from the monthly median of the quotes that pass the checks above.
    - ``clean``: all checks pass.
    """
    province = normalize_province(F.col("province"))
    province_lookup = Lookup.of(
        provinces.select(
            province.alias("area"), F.lit(True).alias("is_listed")
        ).distinct(),
        ["area"],
    )
    is_name_missing = (
        _is_blank("product")
        | _is_blank("market")
        | F.isnull("area")
        | (F.col("area") == "")
    )
    rejection_reason = (
        F.when(F.isnull("quoted_at") | is_name_missing, "incomplete")
        .when(~F.coalesce(is_valid_price(F.col("price")), F.lit(False)), "bad_price")
        .when(F.isnull("is_listed"), "unlisted_province")
    )
    validated = province_lookup.join(
        quotes.withColumn("area", province), "left"
    ).select(*quotes.columns, rejection_reason.alias("status"))
    is_valid = F.isnull("status")
    validated, metrics = materialize_and_measure(validated, sound=F.count_if(is_valid))

    duplicate_filter = KeyFilter.of_frequent(
        validated.filter(is_valid), _DEDUP_KEY, row_count=metrics["sound"]
    )
    unique_quotes, flagged = duplicate_filter.split(validated, also=~is_valid)
    # Materialize invalid quotes and duplicate candidates in one pass for the steps that need only those rows.
    flagged = materialize(flagged)
    rejected = materialize(
        _flag_duplicates_and_outliers(unique_quotes, flagged.filter(is_valid))
    )

    rejected_ids = KeyFilter.of(rejected, ["quote_id"])
    passed, reject_candidates = rejected_ids.split(validated)
    invalid, _ = rejected_ids.split(flagged.filter(~is_valid))
    classified = invalid.unionByName(
        reject_candidates.join(rejected, "quote_id", "left"), allowMissingColumns=True
    )
    classified = materialize(
        classified.select(
            *quotes.columns,
            F.coalesce("status", "verdict", F.lit(CLEAN)).alias("status")
        )
    )
    release(flagged, rejected)
    # The passing quotes get a literal status, so Spark prunes their scan when filtering on any other status.
    return passed.filter(is_valid).withColumn("status", F.lit(CLEAN)).union(classified)


def _is_blank(col_name: str) -> Column:
    """Return whether the column is null or empty once normalized. Checking the first character usually suffices."""
    starts_blank = normalize_name(F.substring(col_name, 1, 1)) == ""
    return F.isnull(col_name) | (starts_blank & (normalize_name(F.col(col_name)) == ""))


def _flag_duplicates_and_outliers(
    unique_quotes: DataFrame, duplicate_candidates: DataFrame
) -> DataFrame:
    """Return the ``quote_id`` and ``verdict`` of each duplicate and outlier.

    Only ``duplicate_candidates`` can contain duplicates, so only those rows are shuffled with their name columns.
    """
    deduplicated = materialize(
        duplicate_candidates.groupBy(*_DEDUP_KEY).agg(
            F.min("quote_id").alias("quote_id")
        )
    )
    duplicates = duplicate_candidates.join(
        deduplicated, "quote_id", "left_anti"
    ).select("quote_id", F.lit("duplicate").alias("verdict"))
    outliers = find_outliers(
        unique_quotes.select(deduplicated.columns).union(deduplicated), unique=True
    )
    return duplicates.union(outliers.select("quote_id", F.lit("outlier")))


def publish_clean_quotes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Correct, canonicalize and validate all quotes; publish the clean ones, quarantine the rest and return both.

    ``store`` contains the ``clean_quotes`` and ``quarantine`` tables. Each run overwrites both.
    """
    store = store or new_scratch_path(spark, "published-quotes")
    quotes = PRICE_QUOTES.read(spark, data_dir).select("quote_id", *CONTENT_COLUMNS)
    changes = QUOTE_CHANGES.read(spark, data_dir)
    clean, quarantine = (
        StoredTable(spark, posixpath.join(store, name))
        for name in ("clean_quotes", "quarantine")
    )
    # An ID that occurs only once across both tables was neither redelivered nor changed.
    quote_ids = quotes.select("quote_id").union(changes.select("quote_id"))
    unchanged, merge_candidates = KeyFilter.of_frequent(quote_ids, ["quote_id"]).split(
        quotes
    )
    with small_tasks(spark):
        merged = materialize(
            apply_changes(
                deduplicate_quotes(merge_candidates, *CONTENT_COLUMNS), changes
            )
        )
        validated = with_status(
            with_canonical_spellings(unchanged.unionByName(merged)),
            read_provinces(spark, data_dir),
        )
        clean.replace(validated.filter(F.col("status") == CLEAN))
        quarantine.replace(validated.filter(F.col("status") != CLEAN))
    release(merged)
    return clean.read().union(quarantine.read())
