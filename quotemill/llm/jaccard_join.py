"""Near-duplicate detection using an exact Jaccard similarity join on word n-grams (shingles).

1. Deduplicate identical sets and prune most of the rest: a set with more private shingles (found in no other set)
   than the threshold allows cannot match anything, and a sample of the shingles is enough to prove that.
2. Count shingle frequencies across the remaining sets to define a global ordering.
3. Apply the prefix filter: similar sets must share one of their rarest shingles (Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", WWW 2008). Assign each set to the cell (bucket) of every prefix
   shingle. Cells are keyed by the smallest document id containing the shingle, so near-duplicates are compared
   once rather than once per shingle.
4. Join the sets within each cell using a trie (:mod:`quotemill.llm.set_trie`).
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segmented_reduce,
    to_list_array,
)
from quotemill.llm.batches import Columns, map_texts
from quotemill.llm.documents import row_key, deduplicate_documents
from quotemill.llm.linking import TILE_ITEMS, find_all_edges, find_connected_components
from quotemill.llm.set_trie import link_similar_sets
from quotemill.llm.texts import Texts, word_ngram_hashes
from quotemill.operators.joins import Lookup, split_join
from quotemill.workspace import materialize, eager_shuffle_cleanup, release

# Fraction of shingles sampled by the prefilter, as a multiple of the allowed mismatch (1 - threshold).
_PREFILTER_MARGIN = Fraction(3, 2)


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Each ``text`` is ASCII-lowercased and converted to a set of ``width``-word shingles; a shorter text is one shingle.
    Two documents share an edge if their similarity is at least ``threshold``, and ``component_id`` is the smallest id
    in the connected component. ``tile_items`` limits the number of sets per trie and does not affect the result.

    A null or wordless text has an empty set and no edges. A null id has no edges and a null component. Rows with the
    same id form one node with the edges of all their texts, and each produces an output row. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    min_similarity = _to_fraction(threshold)
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_digests, duplicate_edges, items = _prepare_join_inputs(
            docs, width, min_similarity
        )
        components = find_connected_components(
            items,
            partial(link_similar_sets, threshold=min_similarity),
            tile_items,
            known_links=duplicate_edges,
        )
        release(items, duplicate_edges)
    joined = split_join(
        doc_digests, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_edges(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return the edges underlying :func:`near_duplicate_groups`, from ``doc_id`` to a smaller ``other_id``.

    Documents with identical sets are represented by the smallest id; the others each get a single edge to it, flagged
    ``is_copy``. All edges between representatives are returned, so n distinct near-duplicates can produce n * n / 2
    edges. Computing only the groups is much cheaper.
    """
    min_similarity = _to_fraction(threshold)
    with eager_shuffle_cleanup(docs.sparkSession):
        _, duplicate_edges, items = _prepare_join_inputs(docs, width, min_similarity)
        similarity_edges = find_all_edges(
            items, partial(link_similar_sets, threshold=min_similarity), tile_items
        )
    all_edges = (
        duplicate_edges.distinct()
        .select("*", F.lit(True))
        .union(similarity_edges.select("*", F.lit(False)))
    )
    return all_edges.toDF("doc_id", "other_id", "is_copy")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest id in each of the :func:`near_duplicate_groups`."""
    docs = deduplicate_documents(docs)
    duplicates = near_duplicate_groups(docs, width, threshold).filter(
        F.col("component_id") != F.col("doc_id")
    )
    return Lookup.of(duplicates.select("doc_id"), ["doc_id"]).join(docs, "left_anti")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _prepare_join_inputs(
    docs: DataFrame, width: int, min_similarity: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set sizes and digests, edges from duplicate sets to their representative, and the join items."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    doc_digests, distinct_sets = _deduplicate_sets(docs, width, min_similarity)
    candidates = distinct_sets.filter(
        F.col("private") <= _max_missing_elements(min_similarity)
    ).select("row_key", "digest", "node", "size")
    items = _build_join_items(
        docs, Lookup.of(candidates, ["row_key"]), width, min_similarity
    )
    with_representative = split_join(doc_digests, distinct_sets, ["digest"])
    duplicate_edges = materialize(
        with_representative.filter(F.col("doc_id") != F.col("node")).select(
            "doc_id", "node"
        )
    )
    release(distinct_sets)
    return doc_digests, duplicate_edges, items


def _hash_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their offsets."""
    words = Texts.of(column).ascii_lower().words()
    ngram_hashes, is_shingle = word_ngram_hashes(words.hashes(), words.offsets, width)
    is_shingle[words.offsets[:-1][words.counts() > 0]] = True
    shingles = splitmix64(ngram_hashes[is_shingle])
    offsets = lengths_to_offsets(segmented_reduce(is_shingle, words.offsets))
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return shingles[is_first_occurrence[:-1]], lengths_to_offsets(
        segmented_reduce(is_first_occurrence[:-1], offsets)
    )


def _compute_shingle_sets(column: pa.Array, width: int) -> Columns:
    return [to_list_array(*_hash_shingles(column, width))]


def _summarize_shingle_sets(column: pa.Array, width: int, screened: float) -> Columns:
    """Return each set's size, digest, and the shingles in the lowest ``screened`` fraction of the hash range."""
    shingles, offsets = _hash_shingles(column, width)
    is_sampled = shingles >> 32 < int(screened * (1 << 32))
    sample = to_list_array(
        shingles[is_sampled], lengths_to_offsets(segmented_reduce(is_sampled, offsets))
    )
    return [
        np.diff(offsets),
        segmented_reduce(shingles, offsets).view(np.int64),
        sample,
    ]


def _deduplicate_sets(
    docs: DataFrame, width: int, min_similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set ``digest``, and each distinct set's representative and sampled ``private`` shingle count."""
    summarize = partial(
        _summarize_shingle_sets,
        width=width,
        screened=float(_PREFILTER_MARGIN * (1 - min_similarity)),
    )
    schema = "n_shingles long, digest long, sample array<long>"
    summaries = materialize(
        map_texts(
            docs.select("doc_id", row_key(), "text"),
            summarize,
            schema,
            ["doc_id", "row_key"],
        )
    )
    valid_summaries = summaries.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    sampled_shingles = valid_summaries.select(
        "digest", F.explode("sample").alias("shingle")
    )
    digest_ranges = sampled_shingles.groupBy("shingle").agg(
        F.min("digest").alias("digest"), F.max("digest").alias("last")
    )
    private_counts = (
        digest_ranges.filter(F.col("digest") == F.col("last"))
        .groupBy("digest")
        .agg(F.count("*").alias("private"))
    )
    representative = F.min(
        F.struct(
            F.col("doc_id").alias("node"), "row_key", F.col("n_shingles").alias("size")
        )
    )
    distinct_sets = (
        valid_summaries.groupBy("digest")
        .agg(representative.alias("first"))
        .join(private_counts, "digest", "left")
    )
    distinct_sets = materialize(
        distinct_sets.select("digest", "first.*", "private").fillna(0, "private")
    )
    doc_digests = materialize(summaries.select("doc_id", "n_shingles", "digest"))
    release(summaries)
    return doc_digests, distinct_sets


def _build_join_items(
    docs: DataFrame, candidates: Lookup, width: int, min_similarity: Fraction
) -> DataFrame:
    """Build the similarity join input: each candidate's shared shingles, by ascending frequency, and its cells."""
    texts = candidates.join(
        deduplicate_documents(docs.select("doc_id", "text")).select(row_key(), "text")
    )
    shingle_sets = materialize(
        map_texts(
            texts,
            partial(_compute_shingle_sets, width=width),
            "shingles array<long>",
            ["digest", "node"],
        )
    )
    exploded = shingle_sets.select(
        "digest", "node", F.explode("shingles").alias("shingle")
    )
    shingle_counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("node").alias("cell")
    )
    shared_shingles = materialize(shingle_counts.filter(F.col("frequency") > 1))
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "cell"))
    ).alias("shared")
    sorted_sets = (
        exploded.drop("node")
        .join(shared_shingles, "shingle")
        .groupBy("digest")
        .agg(sorted_shingles)
        .join(candidates.table, "digest")
    )

    def get_prefix_cells(min_overlap: Fraction) -> Column:
        prefix_length = (
            _max_missing_elements(min_overlap) + 1 - (F.col("size") - F.size("shared"))
        )
        return F.array_distinct(
            F.slice("shared.cell", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
        )

    # An indexed set is only probed by sets at least as large, so it needs a higher overlap.
    items = sorted_sets.select(
        "node",
        "size",
        F.col("shared.shingle").alias("shingles"),
        F.col("shared.frequency").alias("frequencies"),
        get_prefix_cells(min_similarity).alias("cells"),
        F.size(get_prefix_cells(2 * min_similarity / (1 + min_similarity))).alias(
            "stored_in"
        ),
    )
    items = materialize(
        items.filter(
            F.col("size") - F.size("shingles") <= _max_missing_elements(min_similarity)
        )
    )
    release(shingle_sets, shared_shingles, candidates.table)
    return items


def _max_missing_elements(min_overlap: Fraction) -> Column:
    """Return how many of a set's ``size`` elements can be unmatched while meeting the ``min_overlap`` fraction."""
    numerator, denominator = (1 - min_overlap).as_integer_ratio()
    return F.expr(f"size * {numerator} div {denominator}")
