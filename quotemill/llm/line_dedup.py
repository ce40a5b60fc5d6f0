"""Corpus-wide exact and fuzzy line deduplication.

Lines are compared ignoring case, accents, punctuation and whitespace. Two distinct lines match if their edit
similarity meets the threshold, and either one is short or their SimHash fingerprints share a block. One occurrence
is kept from each connected component of matching lines.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cache, partial, reduce
from itertools import compress, pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    from_list_array,
    parent_indices,
    local_positions,
    chunk_by_size,
    concat_ranges,
    segmented_reduce,
    run_offsets,
)
from quotemill.llm.banded_distance import filter_similar_pairs
from quotemill.llm.batches import Columns, map_batches, map_texts, slice_batches
from quotemill.llm.documents import row_key, with_text, deduplicate_documents
from quotemill.llm.edit_distance import (
    is_plainly_within,
    may_be_within,
    within_distance,
)
from quotemill.llm.gram_blocks import draws_needed, compute_ngram_blocks
from quotemill.llm.linking import TILE_ITEMS, UnionFind, find_connected_components
from quotemill.llm.normalise import normalise_texts
from quotemill.llm.pieces import prefilter_pairs
from quotemill.llm.segments import (
    SHORT_LINE_CHARS,
    max_keyed_length,
    needs_all_pairs,
    segment_keys,
)
from quotemill.llm.shared_blocks import (
    group_blocks_by_line,
    order_for_packing,
    is_cell_of_block,
    max_block_id,
    find_shared_blocks,
)
from quotemill.llm.simhash import simhash_blocks
from quotemill.llm.texts import Texts
from quotemill.operators.joins import Lookup, repartition_by_key
from quotemill.operators.key_filter import KeyFilter
from quotemill.workspace import (
    materialize,
    materialize_and_measure,
    eager_shuffle_cleanup,
    release,
)

_DRAWS_PER_BATCH = 12
_MAX_ID = (1 << 63) - 1
_MAX_SEEN_LINES = 1 << 18
_MIN_SHUFFLED_CHARS = 1 << 27
_PAIRS_PER_BATCH = 1 << 17
_MASK_BITS = 64
_SEGMENT_BLOCK = 0
_NEIGHBOUR_RINGS = (0, 1, 6)
# Above this length, aligning pairs individually is faster than batching. The results are identical.
_MAX_BATCH_ALIGN_CHARS = 1448


def deduplicate_lines(
    docs: DataFrame, similarity: float = 0.85, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Remove duplicate lines from the documents, update ``n_chars`` and add ``n_removed_lines``.

    Keeps the first occurrence in the document with the smallest id. ``similarity`` is the threshold on
    1 - edit distance / longer length. Lines that are identical after normalisation always match, as do similar lines
    when one has at most 40 characters. Longer lines must share a block. The number of blocks is derived from
    ``similarity`` to give about 95% recall at the threshold for randomly placed edits, and nearly 100% above it.
    Recall is lower for evenly spaced edits. Lines of under twelve words always share a block if one word differs and
    the rest total at least fifteen bytes. At a threshold of 0.5 or less, all pairs are compared.

    Lines without a letter or digit are always kept, and null text stays null. A document may end up empty. Rows are
    deduplicated on ``doc_id`` and ``text``, and null ids sort last. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    docs = deduplicate_documents(docs)
    keyed_docs = docs.select("*", row_key())
    changed = 1 - Fraction(similarity).limit_denominator(10_000)
    with eager_shuffle_cleanup(docs.sparkSession):
        occurrences, metrics = materialize_and_measure(
            _extract_line_occurrences(keyed_docs),
            lines=F.count("size"),
            chars=F.sum("size"),
        )
        lines = _distinct_lines(occurrences)
        shared_blocks = _collect_shared_blocks(lines, metrics["lines"], changed)
        items = materialize(
            _build_block_items(lines, shared_blocks).unionByName(
                _build_segment_items(lines, changed)
            )
        )
        release(shared_blocks)
        components = _cluster_similar_lines(
            items, changed, tile_items, metrics["chars"] or 0
        )
        duplicates = Lookup.of(
            _find_duplicate_lines(occurrences, components), ["row_key"]
        )
        release(occurrences, items)

    flagged_docs = duplicates.join(keyed_docs, "left").withColumn(
        "lines", F.when(F.isnotnull("surplus"), F.split("text", "\n"))
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "surplus")
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda index: F.get("lines", index)), "\n"
    )
    removed_count = F.coalesce(F.array_size("surplus"), F.lit(0)).cast("long")
    return with_text(flagged_docs, F.coalesce(deduped_text, "text")).select(
        *docs.columns, removed_count.alias("n_removed_lines")
    )


def _word_blocks(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Compute word-level SimHash blocks, which are independent of word order."""
    words = Texts.of(lines).terms()
    return simhash_blocks(words.hashes(), words.lengths(), words.offsets)


def _flat_ngram_blocks(
    lines: pa.Array, changed: Fraction, draws: range
) -> tuple[np.ndarray, np.ndarray]:
    blocks = compute_ngram_blocks(
        lines.to_numpy(zero_copy_only=False).tolist(), changed, draws
    )
    return blocks.ravel(), np.arange(len(blocks) + 1) * blocks.shape[1]


def _check_and_mark_seen(nodes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Add the nodes to ``seen`` and return a mask of the new ones. The set is cleared first if over its size limit."""
    if len(seen) > _MAX_SEEN_LINES:
        seen.clear()
    is_new = []
    for node in nodes.tolist():
        is_new.append(node not in seen)
        seen.add(node)
    return np.array(is_new, bool)


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return the location ``place``, normalised ``line`` and its hash ``node`` for each line with a letter or digit.

    The normalised text is only needed once per node, so it is null if the node is in the task's seen set. ``size`` is
    its length in characters. ``line_id`` is a row id that is only stable once the result is materialized.
    """

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen: set[int] = set()
        for batch in slice_batches(batches):
            texts = normalise_texts(batch["text"])
            lines = texts.lines()
            non_empty = np.flatnonzero(lines.lengths())
            rows = parent_indices(lines.offsets)[non_empty]
            line_numbers = local_positions(lines.offsets)[non_empty].astype(np.int32)
            nodes, data = lines.hashes()[non_empty].view(np.int64), texts.data.tobytes()
            spans = zip(
                lines.starts[non_empty].tolist(),
                lines.ends[non_empty].tolist(),
                _check_and_mark_seen(nodes, seen),
            )
            normalised = pa.array(
                [data[start:end] if is_new else None for start, end, is_new in spans],
                pa.string(),
            )
            sizes = pc.utf8_length(normalised).cast(pa.int64())
            yield [
                batch["doc_id"].take(rows),
                batch["row_key"].take(rows),
                line_numbers,
                nodes,
                normalised,
                sizes,
            ]

    texts = docs.select(
        F.coalesce("doc_id", F.lit(_MAX_ID)).alias("doc_id"), "row_key", "text"
    )
    lines = map_batches(
        texts,
        extract_lines,
        "doc_id long, row_key long, number int, node long, line string, size long",
    )
    location = F.struct("doc_id", "row_key", "number").alias("place")
    return lines.select(
        location,
        "node",
        "line",
        "size",
        F.monotonically_increasing_id().alias("line_id"),
    )


def _distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return one ``line``, ``size`` and ``line_id`` per ``node``, shuffling only the possible duplicates."""
    lines = occurrences.where(F.isnotnull("size")).select(
        "node", "line", "size", "line_id"
    )
    unique_lines, possible_duplicates = KeyFilter.of_frequent(lines, ["node"]).split(
        lines
    )
    return unique_lines.unionByName(
        materialize(order_for_packing(possible_duplicates.dropDuplicates(["node"])))
    )


def _build_segment_items(lines: DataFrame, changed: Fraction) -> DataFrame:
    """Build the items matched on segment keys. All get the same sentinel block, so sharing a cell is sufficient."""

    def compute_segment_keys(column: pa.Array) -> Columns:
        results = [segment_keys(line, changed) for line in column.to_pylist()]
        return [
            [keys for keys, _ in results],
            [stored_count for _, stored_count in results],
        ]

    short_lines = repartition_by_key(
        lines.where(F.col("size") <= max_keyed_length(changed)), "node"
    )
    items = map_texts(
        short_lines,
        compute_segment_keys,
        "cells array<string>, stored_in int",
        keep=["node", "line", "size"],
        text="line",
    )
    cells = F.transform("cells", lambda key: F.xxhash64(key))
    return items.withColumns(
        {"cells": cells, "blocks": F.array(F.lit(_SEGMENT_BLOCK).cast("long"))}
    )


def _collect_shared_blocks(
    lines: DataFrame, line_count: int, changed: Fraction
) -> DataFrame:
    """Return each line's shared ``blocks`` and their ``cells``. Hash draws are batched to limit disk usage."""
    block_dfs = [
        materialize(find_shared_blocks(lines, line_count, _word_blocks, changed))
    ]
    if changed and not needs_all_pairs(changed):
        long_lines = lines.where(F.col("size") > SHORT_LINE_CHARS)
        draws = draws_needed(changed)
        for start in draws[::_DRAWS_PER_BATCH]:
            fingerprint = partial(
                _flat_ngram_blocks,
                changed=changed,
                draws=draws[start : start + _DRAWS_PER_BATCH],
            )
            block_dfs.append(
                materialize(
                    find_shared_blocks(long_lines, line_count, fingerprint, changed)
                )
            )
    shared_blocks = materialize(
        group_blocks_by_line(reduce(DataFrame.union, block_dfs))
    )
    release(*block_dfs)
    return shared_blocks


def _build_block_items(lines: DataFrame, shared_blocks: DataFrame) -> DataFrame:
    """Build the items matched on shared fingerprint blocks."""
    _, candidates = KeyFilter.of(shared_blocks, ["line_id"]).split(lines)
    return (
        candidates.join(shared_blocks.hint("merge"), "line_id")
        .drop("line_id")
        .withColumn("stored_in", F.size("cells"))
    )


def _cluster_similar_lines(
    items: DataFrame, changed: Fraction, tile_items: int, char_count: int
) -> DataFrame:
    """Cluster similar lines into connected components.

    A pair is compared in the cell of its smallest shared block, so blocks above a cell's own are pruned from its rows.
    """
    pruned_blocks = F.filter(
        "blocks",
        lambda block: (block <= max_block_id(F.col("cell")))
        | (block == _SEGMENT_BLOCK),
    )
    return find_connected_components(
        items,
        partial(_link_similar_lines, changed=changed),
        tile_items,
        size_at_once=max(char_count, _MIN_SHUFFLED_CHARS),
        in_bulk=True,
        least_size_share=1 - changed,
        trimmed={"blocks": pruned_blocks},
    )


def _link_similar_lines(
    tiles: pa.RecordBatch, forest: UnionFind, changed: Fraction
) -> None:
    """Link similar lines in ``forest``, where ``changed`` is the maximum normalised edit distance.

    Pairs are prefiltered and aligned in batches. Only very long lines that pass the prefilter are checked individually.
    A pair that shares several blocks is compared only in the cell of the smallest.
    """
    lines, sizes, (block_ids, offsets) = (
        tiles["line"],
        tiles["size"].to_numpy(),
        from_list_array(tiles["blocks"]),
    )
    cells = tiles["cell"].to_numpy().tolist()
    get_line = cache(lambda member: lines[member].as_py())
    get_blocks = cache(
        lambda member: set(block_ids[offsets[member] : offsets[member + 1]].tolist())
    )

    def should_compare(member: int, candidate: int) -> bool:
        block = min(get_blocks(member) & get_blocks(candidate), default=None)
        return block is not None and (
            block == _SEGMENT_BLOCK or is_cell_of_block(cells[member], block)
        )

    for pairs in _generate_candidate_pairs(tiles, forest, changed):
        pairs = prefilter_pairs(lines, pairs, changed)
        pairs = pairs[np.fromiter(starmap(should_compare, pairs.tolist()), bool)]
        is_long = sizes[pairs[:, 0]] > _MAX_BATCH_ALIGN_CHARS
        for member, candidate in filter_similar_pairs(
            lines, pairs[~is_long], changed
        ).tolist():
            forest.link(member, candidate)
        members, candidates = pairs[is_long].T
        for start, end in pairwise(run_offsets(members).tolist()):
            _link_long_line(
                int(members[start]),
                candidates[start:end].tolist(),
                get_line,
                forest,
                changed,
            )


def _link_long_line(
    member: int,
    candidates: list[int],
    get_line: Callable[[int], str],
    forest: UnionFind,
    changed: Fraction,
) -> None:
    """Link a long line to its matching candidates.

    Among near-duplicates, the first match resolves most candidates. Once the fast check is inconclusive for one, the
    rest are prefiltered as a batch.
    """
    line, unresolved = get_line(member), []
    max_distance = len(line) * changed.numerator // changed.denominator
    for candidate in candidates:
        if forest.connected(member, candidate):
            continue
        if not unresolved and is_plainly_within(
            line, get_line(candidate), max_distance
        ):
            forest.link(member, candidate)
        else:
            unresolved.append(candidate)
    if unresolved:
        for candidate in compress(
            unresolved,
            may_be_within(
                line, [get_line(candidate) for candidate in unresolved], max_distance
            ),
        ):
            if not forest.connected(member, candidate) and within_distance(
                line, get_line(candidate), max_distance
            ):
                forest.link(member, candidate)


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, forest: UnionFind, changed: Fraction
) -> Iterator[np.ndarray]:
    """Yield batches of (probing, stored) row index pairs that share a tile and pass the length and block filters.

    A line is stored in the cells that longer lines probe, so pairs are generated only from the longer side. Lines
    closest in length come first, in widening windows. Pairs already connected in ``forest`` at the start of a window,
    as is common in large clusters, are skipped.
    """
    order = (
        pc.sort_indices(
            tiles, [(name, "ascending") for name in ("tile", "size", "line")]
        )
        .to_numpy()
        .view(np.int64)
    )
    sizes = tiles["size"].to_numpy()[order]
    sort_keys = (
        parent_indices(run_offsets(tiles["tile"].to_numpy()[order])) << 32 | sizes
    )
    lower_bounds = np.searchsorted(
        sort_keys, sort_keys - sizes * changed.numerator // changed.denominator
    )
    stored, probing = (
        np.flatnonzero(tiles[side].to_numpy(zero_copy_only=False)[order])
        for side in ("stored", "probing")
    )
    ends = np.searchsorted(stored, probing)
    candidate_counts = ends - np.searchsorted(stored, lower_bounds[probing])
    stored, probing = order[stored], order[probing]
    local_masks, foreign_masks = _block_bitmasks(tiles)
    for window_start, window_end in pairwise((*_NEIGHBOUR_RINGS, None)):
        nearest = ends - 1 - window_start
        counts = np.clip(candidate_counts, window_start, window_end) - window_start
        if not counts.any():
            return
        roots = np.array(forest.roots())
        for chunk in chunk_by_size(counts, _PAIRS_PER_BATCH):
            members = np.repeat(probing[chunk], counts[chunk])
            candidates = stored[concat_ranges(nearest[chunk], counts[chunk], -1)]
            should_compare = (local_masks[members] & local_masks[candidates] != 0) & (
                foreign_masks[members] & foreign_masks[candidates] == 0
            )
            yield np.column_stack([members, candidates])[
                should_compare & (roots[members] != roots[candidates])
            ]


def _block_bitmasks(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return two bitmasks per member: one for its blocks in this cell, and one for its smaller blocks in other cells.

    Within a tile, the first mask has no false negatives: a shared block implies a shared bit. The second has no false
    positives: only the tile's most frequent blocks get a bit, each a unique one, so a shared bit implies a shared block.
    """
    block_ids, offsets = from_list_array(tiles["blocks"])
    row_indices = parent_indices(offsets)
    tile_indices = parent_indices(run_offsets(tiles["tile"].to_numpy()))
    cells = tiles["cell"].to_numpy()[row_indices]
    is_local = is_cell_of_block(cells, block_ids) | (block_ids == _SEGMENT_BLOCK)
    local_bits = is_local.astype(np.int64) << block_ids % _MASK_BITS

    foreign_indices = np.flatnonzero(~is_local & (block_ids < cells))
    codes, unique_keys = pd.factorize(
        tile_indices[row_indices[foreign_indices]] << 32
        | pd.factorize(block_ids[foreign_indices])[0]
    )
    ranks = np.empty_like(unique_keys)
    foreign_bits = np.zeros_like(block_ids)
    ranks[np.lexsort((-np.bincount(codes), unique_keys >> 32))] = local_positions(
        run_offsets(unique_keys >> 32)
    )
    foreign_bits[foreign_indices] = (
        (ranks < _MASK_BITS).astype(np.int64) << ranks % _MASK_BITS
    )[codes]
    return segmented_reduce(local_bits, offsets, np.bitwise_or), segmented_reduce(
        foreign_bits, offsets, np.bitwise_or
    )


def _find_duplicate_lines(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Return the line numbers to remove per affected ``row_key``: all but the first occurrence in each component."""
    lines = occurrences.groupBy("node").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    repeated = lines.join(components, "node", "left").where(
        (F.col("copies") > 1) | F.isnotnull("component")
    )
    clustered = materialize(
        repeated.select(
            "node", "first", F.coalesce("component", "node").alias("component")
        )
    )
    first_occurrences = materialize(
        clustered.groupBy("component").agg(F.min("first").alias("first"))
    )
    candidates = occurrences.join(
        clustered.drop("first").join(first_occurrences, "component"), "node"
    )
    duplicates = candidates.where(F.col("place") != F.col("first"))
    return duplicates.groupBy("place.row_key").agg(
        F.collect_list("place.number").alias("surplus")
    )
