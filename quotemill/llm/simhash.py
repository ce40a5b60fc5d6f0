"""SimHash fingerprints (Charikar, 2002), split into blocks so that similar lines share at least one block.

Each fingerprint bit is a majority vote over pseudo-random hashes of a line's distinct words. By the
pigeonhole principle, two fingerprints whose Hamming distance is less than the number of blocks match on a whole
block. If every word contributed to every bit, one typo in a twelve-word line would flip an eighth of the bits
and change nearly every block. The projection is therefore sparse, as in Li, Hastie and Church, "Very Sparse Random
Projections" (2006): each word is excluded from two blocks out of three, which are unaffected if it changes.

Sparsity adapts to line length. In long lines, words are subsampled by hash, so the same fraction of changed
words is tolerated at any length. In short lines, where a third of the words carry too little information, the
other two thirds are used instead. A single edit can then change every block, so short lines also get one
leave-one-out block per word. Whichever word changes, one of those blocks stays the same.
"""

import numpy as np

from quotemill.llm.arrays import (
    first_occurrences,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    local_positions,
    segmented_reduce,
)

NUM_BLOCKS = 12
# Minimum total bytes of the words in a block. Blocks below this would match many unrelated lines and are dropped.
# Short lines do not rely on their blocks: ``segments`` finds all of their near-duplicates.
MIN_EVIDENCE = 16
SHORT_LINE_WORDS = 11

_BLOCK_BITS = 56
_CHOICES = 3
_QUORUM = 9
_LOW_BITS = np.uint64(0x1111111111111111)
_LOW_HALVES = np.uint64(0x0F0F0F0F0F0F0F0F)


def simhash_blocks(
    hashes: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the SimHash blocks and their per-line offsets, given each line's word hashes and lengths."""
    distinct, counts = first_occurrences(hashes, parent_indices(offsets))
    hashes = hashes[distinct]
    lengths = lengths[distinct]
    offsets = np.searchsorted(distinct, offsets)
    # Mix in each word's count, or all long lines over one small vocabulary would look alike. Leave-one-out blocks
    # omit the count, because editing a repeated word must not change the contribution of its other occurrences.
    features = hashes ^ splitmix64(counts)
    # Each 16-bit slice of a word's hash assigns it to one of three blocks.
    assignments = (
        hashes.view(np.uint16).reshape(-1, NUM_BLOCKS // _CHOICES) % _CHOICES
    ).T.copy()
    blocks = np.empty((len(offsets) - 1, NUM_BLOCKS), np.uint64)
    is_valid = np.empty(blocks.shape, bool)
    for block_id in range(NUM_BLOCKS):
        is_assigned = assignments[block_id // _CHOICES] == block_id % _CHOICES
        use_complement = segmented_reduce(lengths * is_assigned, offsets) < MIN_EVIDENCE
        selected = np.flatnonzero(
            is_assigned ^ np.repeat(use_complement, np.diff(offsets))
        )
        selected = selected.compress(
            _bottom_k_mask(
                splitmix64(hashes.take(selected) + block_id),
                np.searchsorted(selected, offsets),
            )
        )
        selected_offsets = np.searchsorted(selected, offsets)
        blocks[:, block_id] = (
            _bitwise_majority(
                splitmix64(features.take(selected) + block_id), selected_offsets
            )
            * (NUM_BLOCKS + 1)
            + block_id
        )
        is_valid[:, block_id] = (
            segmented_reduce(lengths.take(selected), selected_offsets) >= MIN_EVIDENCE
        )
    # A leave-one-out block also implies that the line has no other words, so spaces count towards MIN_EVIDENCE.
    extra_blocks, extra_line_ids = _short_line_blocks(
        splitmix64(hashes + NUM_BLOCKS), (lengths + 1) * counts, offsets
    )
    line_ids = np.concatenate([np.nonzero(is_valid)[0], extra_line_ids])
    merged = np.concatenate(
        [blocks[is_valid], extra_blocks * (NUM_BLOCKS + 1) + NUM_BLOCKS]
    )
    return merged[np.argsort(line_ids, kind="stable")], lengths_to_offsets(
        np.bincount(line_ids, minlength=len(blocks))
    )


def _short_line_blocks(
    hashes: np.ndarray, byte_counts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the leave-one-out blocks of short lines and their line indices.

    Each line also gets a block over all of its words, which matches lines that have one extra word.
    """
    word_counts = np.diff(offsets)
    block_offsets = lengths_to_offsets(
        np.where(word_counts <= SHORT_LINE_WORDS, word_counts + 1, 0)
    )
    line_ids = parent_indices(block_offsets)
    excluded_positions = local_positions(block_offsets)
    word_offsets = lengths_to_offsets(word_counts[line_ids])
    block_ids = parent_indices(word_offsets)
    positions = local_positions(word_offsets)
    is_selected = positions != excluded_positions[block_ids]
    selected = (offsets[line_ids[block_ids]] + positions)[is_selected]
    selected_offsets = lengths_to_offsets(segmented_reduce(is_selected, word_offsets))
    is_valid = segmented_reduce(byte_counts[selected], selected_offsets) >= MIN_EVIDENCE
    return (
        _bitwise_majority(hashes[selected], selected_offsets)[is_valid],
        line_ids[is_valid],
    )


def _bottom_k_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the ``_QUORUM`` smallest hashes in each sequence."""
    sequence_ids = parent_indices(offsets)
    sort_keys = sequence_ids.view(np.uint64) << 32 | hashes >> 32
    cutoff_indices = np.minimum(offsets[:-1] + _QUORUM, offsets[1:]) - 1
    return sort_keys <= np.sort(sort_keys).take(cutoff_indices.take(sequence_ids))


def _bitwise_majority(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one block per sequence, where each bit is the majority value of one bit position in its ``hashes``.

    Sixteen positions are counted at once in the nibbles of one integer. A nibble counts to 15, above ``_QUORUM``.
    """
    packed_counts = np.column_stack(
        [segmented_reduce(hashes >> bit & _LOW_BITS, offsets) for bit in range(4)]
    )
    counts = np.hstack(
        [packed_counts & _LOW_HALVES, packed_counts >> 4 & _LOW_HALVES]
    ).view(np.uint8)
    return (
        np.packbits(counts > (np.diff(offsets) // 2).astype(np.uint8)[:, None]).view(
            "<u8"
        )
        >> 64 - _BLOCK_BITS
    )
