"""Change data capture (CDC): applies upserts and deletes to the quotes and the means derived from them.

Conflicts are resolved per quote by last-write-wins on change time, regardless of arrival order. These
jobs therefore read the full change log, not just its new rows. Applying a change is idempotent.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup
from quotemill.operators.means import aggregate_price_totals, published_trimmed_means
from quotemill.sinks.stored_table import StoredTable
from quotemill.sources.parsing import QUOTE_FIELDS
from quotemill.sources.selections import deduplicate_quotes, filter_finite_prices
from quotemill.sources.tables import PRICE_QUOTES, QUOTE_CHANGES
from quotemill.workspace import materialize, materialize_and_measure, new_scratch_path

CONTENT_COLUMNS = [*QUOTE_FIELDS, "quoted_at"]
_MEAN_KEY = ["province", "product"]


def is_valid_change_kind() -> Column:
    """Return whether ``kind`` is exactly ``upsert`` or ``delete``. The result is never null."""
    return F.col("kind").isNotNull() & F.col("kind").isin("upsert", "delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per quote by ``changed_at``, breaking ties by the highest ``change_id``."""
    latest = F.max_by(
        F.struct("kind", *CONTENT_COLUMNS), F.struct("changed_at", "change_id")
    )
    return (
        changes.filter(is_valid_change_kind())
        .groupBy("quote_id")
        .agg(latest.alias("winner"))
        .select("quote_id", "winner.*")
    )


def apply_changes(quotes: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``quotes``, which must be unique by ``quote_id``. An upsert replaces every field."""
    changed_ids = changes.filter(is_valid_change_kind()).select("quote_id").distinct()
    unchanged = quotes.select("quote_id", *CONTENT_COLUMNS).join(
        changed_ids, "quote_id", "left_anti"
    )
    return unchanged.unionByName(
        get_latest_changes(changes).filter(F.col("kind") == "upsert").drop("kind")
    )


def compute_means_before_and_after(quotes: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute trimmed means per province and product before (``old_price``) and after (``new_price``) ``changes``.

    A minimum or maximum cannot be retracted from an aggregate, so the quotes must be scanned. One scan is enough:
    unchanged, replaced and new quotes are aggregated separately, then combined into the old and new means.
    """
    latest_changes = get_latest_changes(changes)
    existing = (
        deduplicate_quotes(
            filter_finite_prices(quotes, *_MEAN_KEY), *_MEAN_KEY, "price"
        )
        .join(latest_changes.select("quote_id", "kind"), "quote_id", "left")
        .select(
            *_MEAN_KEY,
            "price",
            F.lit(True).alias("in_old"),
            F.col("kind").isNull().alias("in_new")
        )
    )
    upserted = filter_finite_prices(
        latest_changes.filter(F.col("kind") == "upsert"), *_MEAN_KEY
    ).select(
        *_MEAN_KEY, "price", F.lit(False).alias("in_old"), F.lit(True).alias("in_new")
    )
    states = F.array_compact(
        F.array(
            F.when(F.col("in_old"), "old_price"), F.when(F.col("in_new"), "new_price")
        )
    )
    totals = aggregate_price_totals(
        existing.union(upserted), [*_MEAN_KEY, "in_old", "in_new"]
    )
    means = published_trimmed_means(
        totals.withColumn("state", F.explode(states)), [*_MEAN_KEY, "state"]
    )
    return (
        means.groupBy(*_MEAN_KEY)
        .pivot("state", ["old_price", "new_price"])
        .agg(F.first("avg_price"))
    )


def merge_quote_changes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Merge the change log into the stored quotes and return the updated table.

    ``store`` contains the ``quotes`` and ``unknown_changes`` tables. The first merge starts from
    ``price_quotes``. Readers see the previous snapshot until the merge completes.
    """
    store = store or new_scratch_path(spark, "merged-quotes")
    changes = QUOTE_CHANGES.read(spark, data_dir)
    StoredTable(spark, posixpath.join(store, "unknown_changes")).replace(
        changes.filter(~is_valid_change_kind()).distinct()
    )

    table = StoredTable(spark, posixpath.join(store, "quotes"))
    current = (
        table.read()
        if table.exists()
        else deduplicate_quotes(PRICE_QUOTES.read(spark, data_dir), *CONTENT_COLUMNS)
    )
    table.replace(apply_changes(current, changes))
    return table.read()


def refresh_trimmed_means(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Refresh the published mean prices from the change log and return those that changed.

    ``store`` is the path of the means table. On the first run it is initialized with the means before
    any changes. Later runs recompute only the affected means. If no mean has changed, the table is
    not rewritten.
    """
    table = StoredTable(spark, store or new_scratch_path(spark, "trimmed-means"))
    quotes = PRICE_QUOTES.read(spark, data_dir)
    changes = QUOTE_CHANGES.read(spark, data_dir)
    affected_keys = None
    if table.exists():
        key_lookup = _find_affected_keys(quotes, changes)
        quotes = key_lookup.join(quotes, "left_semi")
        affected_keys = key_lookup.table
    means = materialize(compute_means_before_and_after(quotes, changes))
    if not table.exists():
        table.replace(_to_stored_means(means, "old_price"))
    changed_means, metrics = materialize_and_measure(
        table.read(keys=affected_keys)
        .withColumnRenamed("avg_price", "old_price")
        .join(means.drop("old_price"), _MEAN_KEY, "full")
        .filter(~F.col("old_price").eqNullSafe(F.col("new_price"))),
        count=F.count("*"),
    )
    if metrics["count"]:
        table.replace(
            table.read()
            .join(changed_means, _MEAN_KEY, "left_anti")
            .union(_to_stored_means(changed_means, "new_price"))
        )
    return changed_means


def _find_affected_keys(quotes: DataFrame, changes: DataFrame) -> Lookup:
    """Return every (province, product) key a changed quote has had, including keys from superseded changes."""
    changed_quotes = Lookup.of(
        changes.select("quote_id").distinct(), ["quote_id"]
    ).join(quotes, "left_semi")
    return Lookup.of(
        changed_quotes.select(*_MEAN_KEY).union(changes.select(*_MEAN_KEY)).distinct(),
        _MEAN_KEY,
    )


def _to_stored_means(means: DataFrame, price_col: str) -> DataFrame:
    return means.filter(F.col(price_col).isNotNull()).select(
        *_MEAN_KEY, F.col(price_col).alias("avg_price")
    )
