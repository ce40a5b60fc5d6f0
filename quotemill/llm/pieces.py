"""Vectorized edit-distance prefilter for candidate line pairs, with no false negatives.

The longer line of a pair is split into non-overlapping n-grams (*pieces*). An edit alters at most one piece, and every
other piece occurs in the shorter line near its original position, so the number of missing pieces is a lower bound on
the edit distance. Pieces are compared by hash; collisions can only cause false positives. Except in very long lines,
a piece has so few candidate positions that scanning them is faster than a hash table lookup.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.arrays import (
    bucket_by_size,
    lengths_to_offsets,
    parent_indices,
    local_positions,
    chunk_by_size,
    concat_ranges,
    segmented_reduce,
)
from quotemill.llm.texts import Texts

_MAX_SLIDING_CHARS = 2895
_SLIDING_PIECE_WIDTH = 4
# Wide pieces reject unrelated lines; narrow pieces reject dissimilar lines that share passages.
_PIECE_WIDTHS = (5, 3)
_CHARS_PER_BATCH = 1 << 17
_SLOTS_PER_CHAR = 32
_HASH_BITS = 16
_MULTIPLIER = np.uint32(0x9E3779B1)


def prefilter_pairs(
    lines: pa.Array, pairs: np.ndarray, changed: Fraction
) -> np.ndarray:
    """Return the ``pairs`` whose normalized edit distance may be at most ``changed``, preserving order.

    Each pair is a row of two indices into ``lines``. The second line must be non-empty and no longer than the first.
    """
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    longer_lengths = lengths[pairs[:, 0]]
    is_candidate = np.ones(len(pairs), bool)
    max_edits = longer_lengths * changed.numerator // changed.denominator
    use_sliding = longer_lengths <= _MAX_SLIDING_CHARS
    is_candidate[use_sliding] = (
        _count_missing_pieces_sliding(lines, pairs[use_sliding], max_edits[use_sliding])
        <= max_edits[use_sliding]
    )
    for width in _PIECE_WIDTHS:
        remaining = np.flatnonzero(is_candidate & ~use_sliding)
        for chunk in map(
            remaining.__getitem__,
            chunk_by_size(longer_lengths[remaining], _CHARS_PER_BATCH),
        ):
            is_candidate[chunk] = (
                _count_missing_pieces(lines, pairs[chunk], max_edits[chunk], width)
                <= max_edits[chunk]
            )
    return pairs[is_candidate]


def _count_missing_pieces_sliding(
    lines: pa.Array, pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Count missing pieces like :func:`_count_missing_pieces`, using a sliding window over concatenated pairs."""
    line_indices, inverse = np.unique(pairs, return_inverse=True)
    longer, shorter = inverse.reshape(-1, 2).T
    chars, starts, lengths = _padded_last_bytes(
        lines.take(line_indices), margin=2 * (_MAX_SLIDING_CHARS + _SLIDING_PIECE_WIDTH)
    )
    search_starts = (
        starts[shorter] - (max_edits + lengths[longer] - lengths[shorter]) // 2
    )
    missing_counts = lengths[longer] // _SLIDING_PIECE_WIDTH
    for bucket in bucket_by_size(lengths[longer], 2 * _CHARS_PER_BATCH):
        piece_counts = missing_counts[bucket]
        num_shifts = max_edits[bucket].max() // _SLIDING_PIECE_WIDTH + 1
        windows = sliding_window_view(
            chars, (piece_counts.max() + num_shifts) * _SLIDING_PIECE_WIDTH
        )
        probe_hashes = _piece_hashes(windows[starts[longer[bucket]]])
        is_found = np.zeros(len(probe_hashes), bool)
        for phase in range(_SLIDING_PIECE_WIDTH):
            target_hashes = _piece_hashes(windows[search_starts[bucket] + phase])
            for shift in range(num_shifts):
                is_found[:-num_shifts] |= (
                    probe_hashes[:-num_shifts]
                    == target_hashes[shift : shift - num_shifts]
                )
        is_piece = np.arange(piece_counts.max() + num_shifts) < piece_counts[:, None]
        missing_counts[bucket] -= np.count_nonzero(
            is_found.reshape(is_piece.shape) & is_piece, axis=1
        )
    return missing_counts


def _padded_last_bytes(
    lines: pa.Array, margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a zero-padded array of each character's last UTF-8 byte, plus the line starts and lengths within it."""
    data = np.pad(Texts.of(lines).data, margin)
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    return (
        data[:-1][data[1:] & 0xC0 != 0x80],
        lengths_to_offsets(lengths + 1)[:-1] + margin,
        lengths,
    )


def _piece_hashes(windows: np.ndarray) -> np.ndarray:
    return (windows.ravel().view("<u4") * _MULTIPLIER >> 32 - _HASH_BITS).astype(
        np.uint16
    )


def _count_missing_pieces(
    lines: pa.Array, pairs: np.ndarray, max_edits: np.ndarray, width: int
) -> np.ndarray:
    """Count, per pair, the pieces that are definitely absent from every position reachable within ``max_edits``.

    A piece's candidate positions span ``max_edits`` characters. The shorter line is split into *zones* longer than
    that, so all candidate positions fall in the zone of the first position or the next zone.
    """
    line_indices, inverse = np.unique(pairs, return_inverse=True)
    longer, shorter = inverse.reshape(-1, 2).T
    hashes, starts = _ngram_hashes(lines.take(line_indices).to_pylist(), width)
    lengths = np.diff(starts)
    zone_widths = np.zeros(len(line_indices), np.int64)
    np.maximum.at(zone_widths, shorter, max_edits + width)
    zone_counts = np.where(
        zone_widths > 0, -(-lengths // np.maximum(zone_widths, 1)), 0
    )
    zone_offsets = lengths_to_offsets(zone_counts)
    zone_lines = parent_indices(zone_offsets)
    zones = local_positions(zone_offsets)
    zone_starts = starts[zone_lines] + zones * zone_widths[zone_lines]
    window_lengths = np.minimum(
        2 * zone_widths[zone_lines], starts[zone_lines + 1] - zone_starts
    )
    is_occupied = np.zeros(len(hashes) * _SLOTS_PER_CHAR + (1 << _HASH_BITS), bool)
    is_occupied[
        np.repeat(zone_starts * _SLOTS_PER_CHAR, window_lengths)
        + hashes.take(concat_ranges(zone_starts, window_lengths))
    ] = True

    # A run groups the pieces of one pair whose first candidate position falls in the same zone.
    pair_run_offsets = lengths_to_offsets(zone_counts[shorter])
    pair_indices = parent_indices(pair_run_offsets)
    zones = local_positions(pair_run_offsets)
    piece_counts = lengths[longer] // width
    max_deletions = (max_edits + lengths[longer] - lengths[shorter]) // 2
    run_ends = np.minimum(
        -(
            -(
                (zones + 1) * zone_widths[shorter][pair_indices]
                + max_deletions[pair_indices]
            )
            // width
        ),
        piece_counts[pair_indices],
    )
    run_starts = np.where(zones > 0, np.roll(run_ends, 1), 0)
    probe_hashes = hashes.take(
        concat_ranges(
            starts[longer][pair_indices] + run_starts * width,
            run_ends - run_starts,
            width,
        )
    )
    slots = (
        np.repeat(
            zone_starts[zone_offsets[shorter][pair_indices] + zones] * _SLOTS_PER_CHAR,
            run_ends - run_starts,
        )
        + probe_hashes
    )
    return piece_counts - segmented_reduce(
        is_occupied.take(slots), lengths_to_offsets(run_ends[pair_run_offsets[1:] - 1])
    )


def _ngram_hashes(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-character n-gram at each position, and the line offsets into the hashes."""
    code_points = np.frombuffer(
        "".join([*lines, " " * width]).encode("utf-32-le"), "<u4"
    )
    hashes = np.zeros(len(code_points) - width, np.uint32)
    for offset in range(width):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    hashes >>= 32 - _HASH_BITS
    return hashes, lengths_to_offsets([len(line) for line in lines])
