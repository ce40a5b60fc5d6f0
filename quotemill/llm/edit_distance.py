"""Exact checks for whether two strings are within a given Levenshtein distance."""

import math
from collections import defaultdict

import numpy as np

from quotemill.llm.arrays import lengths_to_offsets

_ANCHOR_CHARS = 12
_CHECK_INTERVAL = 16
_CHAR_BITS = 32
_QGRAM_SIZE = 4
# Unrelated texts share about half their characters, so this many prefix characters per allowed edit rule them out.
_PREFIX_PER_EDIT = 2.1
_PREFIX_MARGIN = 12


def within_distance(one: str, other: str, allowed: int) -> bool:
    """Return whether the strings differ by at most ``allowed`` insertions, deletions and substitutions.

    Upper and lower bounds, computed in roughly linear time, avoid the full computation in nearly all cases.
    """
    if abs(len(one) - len(other)) > allowed:
        return False
    if is_plainly_within(one, other, allowed):
        return True
    one, other = _strip_common_affixes(one, other)
    return (
        _lower_bound(one, other) <= allowed
        and edit_distance(one, other, allowed) <= allowed
    )


def is_plainly_within(one: str, other: str, allowed: int) -> bool:
    """Return whether a fast heuristic alignment needs at most ``allowed`` edits. False negatives are possible."""
    return _upper_bound(*_strip_common_affixes(one, other)) <= allowed


def may_be_within(line: str, candidates: list[str], allowed: int) -> np.ndarray:
    """Return a mask that is False for candidates certain to be more than ``allowed`` edits from ``line``.

    No candidate may be longer than ``line``. Trimming the same number of characters from the end of two strings
    never increases their distance, and each character of the longer one outside a longest common subsequence (LCS)
    costs an edit. The candidates are packed into one integer and their LCS lengths computed together, using the
    bit-vector algorithm of Crochemore et al. (2001).
    """
    prefix = line[: int(allowed * _PREFIX_PER_EDIT) + _PREFIX_MARGIN]
    # The guard bit after each candidate prefix stays zero, which stops carries from spilling into the next one.
    candidate_prefixes = [
        text[: max(len(text) - len(line) + len(prefix), 0)] + " " for text in candidates
    ]
    code_points = np.frombuffer("".join(candidate_prefixes).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets([len(text) for text in candidate_prefixes])
    is_char = np.ones(len(code_points), bool)
    is_char[offsets[1:] - 1] = False
    match_masks = {char: _pack_bits(code_points == ord(char)) for char in set(prefix)}
    unmatched = char_mask = _pack_bits(is_char)
    for char in prefix:
        matches = unmatched & match_masks[char]
        unmatched = (unmatched + matches | unmatched ^ matches) & char_mask
    matched = np.frombuffer(
        (unmatched ^ char_mask).to_bytes(len(code_points) // 8 + 1, "little"), np.uint8
    )
    return (
        len(prefix)
        - np.add.reduceat(
            np.unpackbits(matched, bitorder="little"), offsets[:-1], dtype=int
        )
        <= allowed
    )


def edit_distance(one: str, other: str, limit: float = math.inf) -> int:
    """Return the Levenshtein distance, exiting early with a value above ``limit`` once it is certain to exceed it.

    Uses the bit-vector algorithm of Myers (1999), as formulated by Hyyrö (2001).
    """
    shorter, longer = sorted((one, other), key=len)
    bitmaps: defaultdict[str, bytearray] = defaultdict(
        lambda: bytearray(len(longer) // 8 + 1)
    )
    for position, char in enumerate(longer):
        bitmaps[char][position >> 3] |= 1 << (position & 7)
    match_masks = {
        char: int.from_bytes(bitmap, "little") for char, bitmap in bitmaps.items()
    }
    row_mask = (1 << len(longer)) - 1
    vertical_pos, vertical_neg = row_mask, 0
    for column, char in enumerate(shorter):
        # Values on the diagonal ending in the result never decrease, so each one is a lower bound.
        if column % _CHECK_INTERVAL == 0:
            mask = (1 << column + len(longer) - len(shorter)) - 1
            if (
                bound := column
                + (vertical_pos & mask).bit_count()
                - (vertical_neg & mask).bit_count()
            ) > limit:
                return bound
        matches = match_masks.get(char, 0)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        )
        horizontal_pos = (
            vertical_neg | (diagonal_zero | vertical_pos) ^ row_mask
        ) << 1 | 1
        horizontal_neg = (diagonal_zero & vertical_pos) << 1
        vertical_pos = (
            horizontal_neg | (diagonal_zero | horizontal_pos) ^ row_mask
        ) & row_mask
        vertical_neg = diagonal_zero & horizontal_pos & row_mask
    return len(shorter) + vertical_pos.bit_count() - vertical_neg.bit_count()


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    for _ in range(2):
        length = min(len(one), len(other))
        one_bits, other_bits = (
            int.from_bytes(text[:length].encode("utf-32-be")) for text in (one, other)
        )
        prefix_length = (
            length * _CHAR_BITS - (one_bits ^ other_bits).bit_length()
        ) // _CHAR_BITS
        one, other = one[prefix_length:][::-1], other[prefix_length:][::-1]
    return one, other


def _upper_bound(one: str, other: str) -> int:
    """Return the cost of a heuristic alignment that matches an anchor near the middle and recurses on both sides."""
    if len(one) > _ANCHOR_CHARS:
        max_shift = abs(len(one) - len(other)) + 4 * _ANCHOR_CHARS
        for eighths in (4, 3, 5, 2, 6):
            start = (len(one) - _ANCHOR_CHARS) * eighths // 8
            end = start + _ANCHOR_CHARS
            match_start = other.find(
                one[start:end], max(start - max_shift, 0), end + max_shift
            )
            if match_start >= 0:
                sides = (one[:start], other[:match_start]), (
                    one[end:],
                    other[match_start + _ANCHOR_CHARS :],
                )
                return sum(
                    _upper_bound(*_strip_common_affixes(*side)) for side in sides
                )
    return max(len(one), len(other))


def _lower_bound(one: str, other: str) -> float:
    """Return a lower bound on the distance by counting unshared q-grams, as one edit changes at most q of them."""
    one_grams, other_grams = (
        {
            text[start : start + _QGRAM_SIZE]
            for start in range(len(text) - _QGRAM_SIZE + 1)
        }
        for text in (one, other)
    )
    return (
        max(len(one_grams), len(other_grams)) - len(one_grams & other_grams)
    ) / _QGRAM_SIZE
