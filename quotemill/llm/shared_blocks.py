"""Find lines that share a block, where each line has hundreds of blocks and nearly all are unique to it.

Blocks are shuffled as binary *packs*, one per bucket, because shuffling a row per block would cost far more than
computing the block. Each *entry* in a pack is a 64-bit integer encoding the block hash, the line's size class and the
low bits of the line id. The high id bits are constant within a pack. Entries are sorted and stored column-wise as four
16-bit words, so the most significant word, which rarely changes, compresses to almost nothing.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    count_values,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    segmented_reduce,
    run_offsets,
    to_list_array,
)
from quotemill.llm.batches import Columns, map_batches, slice_batches
from quotemill.session import get_fixed_partition_count

_LINES_PER_BUCKET = 1 << 13
_ID_BITS = 15
_SIZE_BITS = 8
_SIZES_PER_DOUBLING = 16
_LINE_BITS = _SIZE_BITS + _ID_BITS
_ID_MASK = (1 << _ID_BITS) - 1
_MAX_SIZE_CODE = (1 << _SIZE_BITS) - 1
# A block id differs from its cell id only in this many low bits.
_BLOCK_SUFFIX_BITS = 32
_QUARTERS = 4
_GROUP_ID_BITS = 13

# Maps a column of lines to a flat array of blocks and the per-line offsets into it.
Fingerprint = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def order_for_packing(lines: DataFrame) -> DataFrame:
    """Repartition and sort ``lines`` to co-locate consecutive ids, which produces fewer, larger packs."""
    return lines.repartition(F.shiftright("line_id", _ID_BITS)).sortWithinPartitions(
        "line_id"
    )


def find_shared_blocks(
    lines: DataFrame, line_count: int, fingerprint: Fingerprint, changed: Fraction
) -> DataFrame:
    """Return ``line_id``, ``cell`` and ``block`` for each shared block, given ``line_id`` and ``line`` columns.

    The cell id is a hash of the block's lowest line id, so most line pairs are compared only once. The block id is a
    hash of all its line ids, so the many blocks shared by two near duplicates collapse into one. A block is split
    wherever the gap between its line lengths is too large for the maximum normalized edit distance ``changed``.
    """
    num_buckets = max(
        line_count // _LINES_PER_BUCKET, get_fixed_partition_count(lines.sparkSession)
    )
    max_size_gap = math.ceil(-math.log2(1 - changed) * _SIZES_PER_DOUBLING + 1e-6)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bounds = (
            np.arange(1, num_buckets, dtype=np.uint64)
            * ((1 << 64 - _LINE_BITS) // num_buckets)
            << _LINE_BITS
        )
        for base_id, chunks in groupby(
            _generate_entries(batches, fingerprint), itemgetter(0)
        ):
            entries = np.concatenate([chunk for _, chunk in chunks])
            entries.sort()
            entry_words = entries.view("<u2").reshape(-1, _QUARTERS).T.copy()
            by_bucket = np.hsplit(entry_words, np.searchsorted(entries, bounds))
            nonempty_buckets = [
                bucket for bucket, chunk in enumerate(by_bucket) if chunk.size
            ]
            yield [
                nonempty_buckets,
                [base_id] * len(nonempty_buckets),
                [by_bucket[bucket].copy().tobytes() for bucket in nonempty_buckets],
            ]

    packs = map_batches(
        lines.select("line_id", "line"),
        pack_entries,
        "bucket long, first_id long, entries binary",
    )
    schema = "line_id long, cell long, block long"
    return (
        packs.groupBy("bucket")
        .applyInArrow(
            lambda bucket_packs: _find_shared_in_bucket(bucket_packs, max_size_gap),
            schema,
        )
        .distinct()
    )


def group_blocks_by_line(shared: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_shared_blocks` into distinct ``cells`` and ``blocks`` per ``line_id``."""
    by_id_range = shared.groupBy(F.shiftright("line_id", _GROUP_ID_BITS))
    return by_id_range.applyInArrow(
        _aggregate_by_line, "line_id long, cells array<long>, blocks array<long>"
    )


def is_cell_of_block(cell_id: int, block_id: int) -> bool:
    """Return whether the block belongs to the cell. Hash collisions can cause rare false positives."""
    return cell_id >> _BLOCK_SUFFIX_BITS == block_id >> _BLOCK_SUFFIX_BITS


def max_block_id(cell_id: Column) -> Column:
    """Return the largest possible block id in the given cell."""
    return cell_id.bitwiseOR((1 << _BLOCK_SUFFIX_BITS) - 1)


def _generate_entries(
    batches: Iterator[pa.RecordBatch], fingerprint: Fingerprint
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(base_id, entries)`` per chunk of lines, where ``base_id`` holds the high id bits the entries omit."""
    for batch in slice_batches(map(_sort_by_length, batches), "line"):
        (blocks, offsets), line_ids = (
            fingerprint(batch["line"]),
            batch["line_id"].to_numpy(),
        )
        size_classes = np.minimum(
            np.log2(pc.utf8_length(batch["line"]).to_numpy()) * _SIZES_PER_DOUBLING,
            _MAX_SIZE_CODE,
        )
        line_codes = size_classes.astype(np.int64) << _ID_BITS | line_ids & _ID_MASK
        base_ids = line_ids & ~_ID_MASK
        entries = splitmix64(blocks) << _LINE_BITS | np.repeat(
            line_codes.view(np.uint64), np.diff(offsets)
        )
        for start, end in pairwise(run_offsets(base_ids)):
            yield int(base_ids[start]), entries[offsets[start] : offsets[end]]


def _sort_by_length(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Sort lines by length within each pack's id range, because lines of similar length are hashed together."""
    return lines.take(
        np.lexsort(
            (
                pc.binary_length(lines["line"]).to_numpy(),
                lines["line_id"].to_numpy() >> _ID_BITS,
            )
        )
    )


def _find_candidate_duplicates(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all entries with a duplicate hash, in ascending order, and their line ids. May include false positives."""
    chunks = [
        np.frombuffer(pack.as_buffer(), "<u2").reshape(_QUARTERS, -1)
        for pack in packs["entries"]
    ]
    entry_words = np.hstack(chunks)
    offsets = lengths_to_offsets([chunk.shape[1] for chunk in chunks])
    # Use the low 32 bits of each hash, since the high bits barely vary within a bucket.
    hashes = (
        entry_words[3].astype(np.uint32) << 16 | entry_words[2]
    ) << 32 - _LINE_BITS | entry_words[1] >> _LINE_BITS - 16
    sorted_hashes = np.sort(hashes)
    mask = (2 << len(hashes).bit_length()) - 1
    is_duplicate = np.zeros(mask + 1, bool)
    is_duplicate[sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] & mask] = (
        True
    )
    candidate_indices = np.flatnonzero(is_duplicate.take(hashes & mask))
    entries = entry_words[:, candidate_indices].T.copy().view("<i8").ravel()
    line_ids = (
        packs["first_id"].to_numpy()[
            np.searchsorted(offsets, candidate_indices, "right") - 1
        ]
        | entries & _ID_MASK
    )
    order = np.argsort(entries)
    return entries[order], line_ids[order]


def _find_shared_in_bucket(packs: pa.Table, max_size_gap: int) -> pa.Table:
    entries, line_ids = _find_candidate_duplicates(packs)
    is_boundary = np.ones(len(entries) + 1, bool)
    is_boundary[1:-1] = (np.diff(entries >> _LINE_BITS) != 0) | (
        np.diff(entries >> _ID_BITS) > max_size_gap
    )
    block_offsets = np.flatnonzero(is_boundary)
    min_line_ids, max_line_ids = (
        segmented_reduce(line_ids, block_offsets, ufunc)
        for ufunc in (np.minimum, np.maximum)
    )
    cell_ids = splitmix64(min_line_ids).view(np.int64)
    block_indices = parent_indices(block_offsets)
    block_ids = cell_ids ^ (
        segmented_reduce(splitmix64(line_ids), block_offsets) >> 64 - _BLOCK_SUFFIX_BITS
    ).view(np.int64)
    shared = np.flatnonzero((min_line_ids != max_line_ids)[block_indices])
    return pa.table(
        {
            "line_id": line_ids[shared],
            "cell": cell_ids[block_indices[shared]],
            "block": block_ids[block_indices[shared]],
        }
    )


def _aggregate_by_line(shared: pa.Table) -> pa.Table:
    line_ids, line_indices = np.unique(
        shared["line_id"].to_numpy(), return_inverse=True
    )
    columns = {"line_id": line_ids}
    for column in ("cell", "block"):
        unique_values, value_indices = np.unique(
            shared[column].to_numpy(), return_inverse=True
        )
        distinct_pairs, _ = count_values(line_indices << 32 | value_indices)
        columns[f"{column}s"] = to_list_array(
            unique_values[distinct_pairs % (1 << 32)], run_offsets(distinct_pairs >> 32)
        )
    return pa.table(columns)
