"""Detect and remove benchmark contamination in training texts, using only built-in Spark functions.

A word is a run of digits, ASCII letters and non-ASCII characters, with A to Z lowercased. A benchmark
n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter. The n-gram hashes
are broadcast as a fixed-size Bloom filter, each document is scanned against it within its partition,
and the few candidate matches are verified exactly. Document text is never shuffled.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import to_document_schema, row_key, with_text
from quotemill.operators.joins import Lookup, split_join
from quotemill.workspace import materialize

_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATOR_RANGES}]+"
_SEPARATORS = re.sub(_WORD_PATTERN, "", "".join(map(chr, range(128))))
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# These cap both broadcasts regardless of benchmark size. A fuller filter only means more false positives to verify.
_SET_SLOTS = 1 << 21
_FIRST_WORD_SLOTS = 1 << 18
_BLOOM_BITS_PER_NGRAM = 4


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Report the overlap of each document (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    The result has ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``spans``, those words
    as inclusive, zero-based ranges from ``first`` to ``last``; and ``item_ids``, the sorted ids of the matched items.

    Null text is treated as empty on both sides. Items with a null id produce matches but are not listed, and
    duplicate items are listed once. Duplicate documents and null ids each get their own row. An empty benchmark
    matches nothing. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    matches = materialize(_find_ngram_matches(docs, benchmark, width))
    doc_rows = matches.filter("is_roll_call").select("doc_id", "row_key", "n_words")
    joined = split_join(
        doc_rows, _aggregate_matches(matches), ["row_key"], "left"
    ).fillna(0, "n_hit")
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return joined.select("doc_id", "n_words", "n_hit", *array_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return the documents in which :func:`find_contamination` finds no match."""
    docs = to_document_schema(docs)
    hit_keys = (
        _find_ngram_matches(docs, benchmark, width)
        .filter(F.col("item_ids").isNotNull())
        .select("row_key")
        .distinct()
    )
    return (
        Lookup.of(hit_keys, ["row_key"])
        .join(docs.select("*", row_key()), "left_anti")
        .select(docs.columns)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return all documents, removing each :func:`find_contamination` span from its first word to its last."""
    docs = to_document_schema(docs)
    lookup = Lookup.of(
        _aggregate_matches(_find_ngram_matches(docs, benchmark, width)).select(
            "row_key", "spans"
        ),
        ["row_key"],
    )
    with_spans = lookup.join(docs.select("*", row_key()), "left")
    # Prepend a space so that the segments start with a separator and word n is at one-based index 2n + 2.
    segments = F.regexp_extract_all(
        F.concat(F.lit(" "), "text"),
        F.lit(f"[{_SEPARATOR_RANGES}]+|{_WORD_PATTERN}"),
        0,
    )
    starts = F.array_prepend(F.transform("spans", lambda span: 2 * span["last"] + 3), 1)
    ends = F.array_append(
        F.transform("spans", lambda span: 2 * span["first"] + 2), F.size("pieces") + 1
    )
    clean_parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.array_join(F.slice("pieces", start, end - start), ""),
    )
    clean_text = F.substr(F.array_join(clean_parts, ""), F.lit(2))
    segmented = with_spans.withColumn(
        "pieces", F.when(F.col("spans").isNotNull(), segments)
    )
    return with_text(segmented, F.coalesce(clean_text, "text")).select(docs.columns)


def _tokenize() -> Column:
    """Split ``text`` into words. Lowercasing and replacing separators in one pass is far faster than regex matching."""
    normalized = F.translate(
        F.coalesce("text", F.lit("")),
        _UPPER + _SEPARATORS,
        _LOWER + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _ngram_at_position() -> Column:
    return F.slice("words", F.col("position") + 1, F.col("length"))


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct n-gram as a ``window`` string, with the ids of the items that contain it."""
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    with_length = items.withColumn("length", F.least(F.size("words"), F.lit(width)))
    exploded = with_length.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    return exploded.groupBy(
        F.array_join(_ngram_at_position(), " ").alias("window")
    ).agg(F.collect_set("item_id").alias("item_ids"))


def _first_word_slot(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(_FIRST_WORD_SLOTS))


def _bloom_slot() -> Column:
    return F.pmod(F.shiftright("hash", 32), F.lit(_SET_SLOTS))


def _bloom_mask() -> Column:
    """Return an n-gram's bitmask within its 64-bit Bloom filter slot."""
    shifts = (
        f"CAST(shiftright(hash, {6 * n}) & 63 AS INT)"
        for n in range(_BLOOM_BITS_PER_NGRAM)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))


def _find_ngram_matches(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Return a row with ``item_ids`` per n-gram match, and a marker row flagged ``is_roll_call`` per document."""
    ngram_lookup = Lookup.of(_build_benchmark_ngrams(benchmark, width), ["window"])
    ngrams = ngram_lookup.table.select(
        F.split("window", " ").alias("words")
    ).withColumn("hash", F.xxhash64("words"))
    bloom_filter = ngrams.groupBy(_bloom_slot().alias("slot")).agg(
        F.bit_or(_bloom_mask()).alias("bits")
    )
    by_first_word = ngrams.groupBy(
        _first_word_slot(F.get("words", 0)).alias("first_word")
    )
    lengths = by_first_word.agg(F.collect_set(F.size("words")).alias("lengths"))

    # Whole-stage codegen fuses everything up to the filter into one loop, so the words array is shared, not copied.
    tokenized = docs.select("doc_id", row_key(), _tokenize().alias("words"))
    tokens = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    with_lengths = tokens.join(
        F.broadcast(lengths),
        _first_word_slot(F.col("word")) == F.col("first_word"),
        "left",
    )
    exploded = with_lengths.select(
        "*", F.posexplode_outer("lengths").alias("attempt", "length")
    )
    hashed = exploded.withColumn("hash", F.xxhash64(_ngram_at_position()))
    probed = hashed.join(
        F.broadcast(bloom_filter), _bloom_slot() == F.col("slot"), "left"
    )
    might_match = F.col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask()
    is_doc_marker = (F.coalesce("position", F.lit(0)) == 0) & (
        F.coalesce("attempt", F.lit(0)) == 0
    )
    candidates = probed.filter(is_doc_marker | might_match).select(
        "doc_id",
        "row_key",
        F.size("words").cast("long").alias("n_words"),
        "position",
        "length",
        is_doc_marker.alias("is_roll_call"),
        F.when(might_match, F.array_join(_ngram_at_position(), " ")).alias("window"),
    )
    return ngram_lookup.join(candidates, "left")


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Compute ``n_hit``, ``spans`` and ``item_ids`` for each ``row_key`` with at least one match."""
    aggs = F.collect_set(F.struct("position", "length")).alias("hits"), F.collect_set(
        "item_ids"
    ).alias("item_ids")
    per_doc = matches.filter(F.isnotnull("item_ids")).groupBy("row_key").agg(*aggs)
    covered = F.transform(
        "hits",
        lambda hit: F.sequence(hit["position"], hit["position"] + hit["length"] - 1),
    )
    merged = per_doc.withColumns(
        {
            "covered": _sorted_union(covered),
            "item_ids": _sorted_union(F.col("item_ids")),
        }
    )
    spans = _consecutive_runs(F.col("covered")).alias("spans")
    return merged.select(
        "row_key", F.size("covered").cast("long").alias("n_hit"), spans, "item_ids"
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _consecutive_runs(numbers: Column) -> Column:
    """Collapse a sorted array into inclusive ranges of consecutive values."""
    starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
