"""Exact set similarity self-join using Jaccard similarity.

Uses the prefix and length filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (WWW 2008). With items sorted by ascending frequency, similar sets must have
overlapping prefixes, so very common items generate no candidates. Sets become a candidate pair only
if they have similar sizes and share *two* prefix items, which rarely happens by chance. This is the k-wise
filter of Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Most remaining
candidates are pruned immediately by the bitmap filter of Sandes et al. (Information Systems, 2020).

Each set is stored as one array of distinct items, which is suitable for up to a few million items per set.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup, split_join
from quotemill.workspace import materialize

_ITEMS_PER_CLASS = 4


def find_similar_sets(
    memberships: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of owners whose sets have at least ``min_size`` items and reach ``min_similarity``.

    ``memberships`` has one row per ``owner`` and ``item``. The result has ``owner_a`` < ``owner_b``,
    ``shared_count`` and ``similarity``. Identical sets are deduplicated before comparison.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(str(min_similarity)).limit_denominator(10**6)
    owner_sets = _build_frequency_ordered_sets(materialize(memberships), min_size)
    sets = materialize(
        owner_sets.groupBy("set_id").agg(
            F.first("items").alias("items"), F.count("*").alias("owners")
        )
    )
    identical_pairs = sets.filter(F.col("owners") > 1).select(
        F.col("set_id").alias("set_a"),
        F.col("set_id").alias("set_b"),
        F.size("items").cast("bigint").alias("shared_count"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = _verify_candidates(
        _find_candidate_pairs(sets, threshold), sets, threshold
    ).unionByName(identical_pairs)
    return (
        _join_both_sides(pairs, owner_sets, "owner")
        .filter(
            (F.col("set_a") != F.col("set_b")) | (F.col("owner_a") < F.col("owner_b"))
        )
        .select(
            F.least("owner_a", "owner_b").alias("owner_a"),
            F.greatest("owner_a", "owner_b").alias("owner_b"),
            "shared_count",
            "similarity",
        )
    )


def _build_frequency_ordered_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each ``owner`` with its ``items`` sorted by ascending frequency and their hash as ``set_id``."""
    frequencies = Lookup.of(memberships.groupBy("item").count(), ["item"])
    return materialize(
        frequencies.join(memberships)
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "items"
            )
        )
        .filter(F.size("items") >= min_size)
        .withColumn("set_id", F.unhex(F.sha2(F.to_json("items"), 256)))
    )


def _meets_threshold(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``count >= ratio * total`` in integer arithmetic, so that pairs exactly at the threshold are kept."""
    return (
        count.cast("bigint") * ratio.denominator
        >= total.cast("bigint") * ratio.numerator
    )


def _build_bitmap(items: Column) -> Column:
    """Build a 64-bit bitmap, flipping one bit per item. Hamming distance is a lower bound on symmetric difference size."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        items,
        zero,
        lambda bits, item: bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.hash(item))
        ),
    )


def _generate_signatures(
    sets: DataFrame,
    threshold: Fraction,
    min_overlap: Fraction,
    min_size_ratio: Fraction,
    side: str,
) -> DataFrame:
    """Hash pairs of prefix items into signatures. Sharing ``min_overlap`` of a set implies sharing a signature.

    Pairing all prefix items would be quadratic in the set size. Instead, items are hashed into c classes and paired
    within each, and the prefix is extended so that c + 1 items must be shared, putting two in the same class. Both sets
    must use the same c, so it is derived from the smaller set's size ``band``, the floor of its base-2 logarithm.
    """
    size = F.size("items")
    band = F.col("band")
    num_classes = F.col("classes")
    min_candidate_size = F.greatest(F.floor(size * float(min_size_ratio)), F.lit(1))
    band_min_size = F.pow(2, band)
    target_num_classes = F.greatest(
        F.floor(band_min_size * float(1 - threshold) / _ITEMS_PER_CLASS), F.lit(1)
    )
    min_shared_count = F.ceil(
        band_min_size * threshold.numerator / threshold.denominator
    )
    banded = (
        sets.withColumns({"size": size, "bitmap": _build_bitmap(F.col("items"))})
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    F.length(F.bin(min_candidate_size)) - 1, F.length(F.bin(size)) - 1
                )
            ),
        )
        .withColumn("classes", F.least(target_num_classes, min_shared_count - 1))
    )
    metadata_cols = ["set_id", "size", "bitmap", "band", "classes"]
    exploded_items = banded.select(
        *metadata_cols, F.posexplode("items").alias("skipped", "item")
    )
    prefix_items_by_class = (
        exploded_items.filter(
            _meets_threshold(
                F.col("size") - F.col("skipped") + num_classes,
                min_overlap,
                F.col("size"),
            )
        )
        .groupBy(
            *metadata_cols,
            F.pmod(F.xxhash64("item"), F.greatest(num_classes, F.lit(1))),
        )
        .agg(F.collect_list(F.xxhash64("item")).alias("mates"))
    )
    # Sets small enough to match on a single shared item have no classes, so pair each item with itself.
    first, second = F.col("first"), F.col("second")
    return (
        prefix_items_by_class.withColumn("first", F.explode("mates"))
        .withColumn("second", F.explode("mates"))
        .filter(F.when(num_classes > 0, first < second).otherwise(first == second))
        .select(
            F.xxhash64(band, first, second).alias("signature"),
            F.col("set_id").alias(f"set_{side}"),
            F.col("size").alias(f"size_{side}"),
            F.col("bitmap").alias(f"bitmap_{side}"),
        )
    )


def join_on_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per signature shared by a ``set_a`` and a ``set_b``. The row count measures the join's cost."""
    smaller_set_signatures = _generate_signatures(
        sets, threshold, 2 * threshold / (1 + threshold), Fraction(1), "a"
    )
    return Lookup.of(smaller_set_signatures, ["signature"]).multiply(
        _generate_signatures(sets, threshold, threshold, threshold, "b"), "set_b"
    )


def _find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass all filters, with ``set_a`` no larger than ``set_b``.

    Two sets meet the threshold if and only if their intersection is at least ``min_overlap_ratio`` of their summed sizes.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    size_a, size_b = F.col("size_a"), F.col("size_b")
    hamming_distance = F.bit_count(F.col("bitmap_a").bitwiseXOR(F.col("bitmap_b")))
    return (
        join_on_signatures(sets, threshold)
        .filter(
            _meets_threshold(
                size_a + size_b - hamming_distance,
                2 * min_overlap_ratio,
                size_a + size_b,
            )
        )
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
        )
        .filter(_meets_threshold(size_a, threshold, size_b))
        .select("set_a", "set_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = F.col("shared_count")
    union_size = F.size("items_a") + F.size("items_b") - intersection_size
    return (
        _join_both_sides(candidates, sets, "items")
        .withColumn(
            "shared_count",
            F.size(F.array_intersect("items_a", "items_b")).cast("bigint"),
        )
        .filter(
            _meets_threshold(
                intersection_size,
                threshold / (1 + threshold),
                F.size("items_a") + F.size("items_b"),
            )
        )
        .select(
            "set_a",
            "set_b",
            "shared_count",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _join_both_sides(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``sets`` onto both sides of each pair, with the suffixes ``_a`` and ``_b``."""
    for side in ("a", "b"):
        renamed = sets.select(
            F.col("set_id").alias(f"set_{side}"),
            F.col(column).alias(f"{column}_{side}"),
        )
        pairs = split_join(pairs, renamed, [f"set_{side}"])
    return pairs
