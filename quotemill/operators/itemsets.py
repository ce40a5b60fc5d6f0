"""Level-wise frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so one frequent set of thirty items makes it enumerate a billion
subsets. Here each row is an occurrence of a frequent itemset in a basket, and ``rest`` holds the basket's items
that could still extend it. As in Apriori, an item is pruned from ``rest`` once it is infrequent with a smaller set.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup, repartition_by_key
from quotemill.workspace import materialize


def find_frequent_itemsets(
    memberships: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_share: float,
    max_size: int,
) -> DataFrame:
    """Return the sorted ``items`` and the ``count`` of each frequent itemset of size 2 to ``max_size``.

    ``memberships`` has one row per basket and item. ``min_share`` is the minimum support: an itemset is
    frequent if at least that fraction of the baskets contain it.
    """
    if max_size < 2 or not 0 < min_share <= 1:
        raise ValueError(
            "sets need a size of at least 2 and a share above 0 and at most 1"
        )
    memberships = materialize(memberships)
    min_count = math.ceil(
        Fraction(str(min_share)) * memberships.select(*basket_cols).distinct().count()
    )
    occurrences = repartition_by_key(
        _deduplicate_baskets(memberships, basket_cols, item_col, min_count), "rest"
    )

    levels, prefix_cols = [], []
    for position in range(1, max_size):
        prefix_cols = [*prefix_cols, f"item_{position}"]
        occurrences = _extend_prefixes(occurrences, prefix_cols[-1])
        extensions = Lookup.of(
            _find_frequent_extensions(occurrences, prefix_cols, min_count), prefix_cols
        )
        level = extensions.table.select(*prefix_cols, F.inline("endings"))
        levels.append(
            level.select(F.array(*prefix_cols, "ending").alias("items"), "count")
        )
        if extensions.is_empty():
            break
        candidate_items = F.array_intersect("rest", F.col("endings.ending"))
        occurrences = (
            extensions.join(occurrences)
            .withColumn("rest", candidate_items)
            .drop("endings")
        )
    return reduce(DataFrame.union, levels)


def _deduplicate_baskets(
    memberships: DataFrame, basket_cols: Sequence[str], item_col: str, min_count: int
) -> DataFrame:
    """Return each distinct basket of frequent items as the sorted array ``rest``, with its count in ``copies``.

    Array sizes are bounded: the number of frequent items is at most the mean basket size over the minimum support.
    """
    item_counts = memberships.groupBy(item_col).count()
    frequent_items = Lookup.of(
        item_counts.filter(F.col("count") >= min_count).select(item_col), [item_col]
    )
    return materialize(
        frequent_items.join(memberships)
        .groupBy(*basket_cols)
        .agg(F.sort_array(F.collect_list(item_col)).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("copies"))
    )


def _extend_prefixes(occurrences: DataFrame, output_col: str) -> DataFrame:
    """Explode ``rest`` into ``output_col``, keeping only the subsequent items in each row's ``rest``."""
    return (
        occurrences.select("*", F.posexplode("rest").alias("index", output_col))
        .withColumn("rest", F.slice("rest", F.col("index") + 2, F.size("rest")))
        .drop("index")
    )


def _find_frequent_extensions(
    occurrences: DataFrame, prefix_cols: list[str], min_count: int
) -> DataFrame:
    """Return the items that extend each prefix to a frequent itemset, with their counts, as ``endings``."""
    return (
        occurrences.select(*prefix_cols, F.explode("rest").alias("ending"), "copies")
        .groupBy(*prefix_cols, "ending")
        .agg(F.sum("copies").alias("count"))
        .filter(F.col("count") >= min_count)
        .groupBy(*prefix_cols)
        .agg(F.collect_list(F.struct("ending", "count")).alias("endings"))
    )
