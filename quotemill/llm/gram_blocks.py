"""SimHash blocks over character n-grams, so that a typo affects a few n-grams rather than a whole word.

Each line is split into zones of equal length. A draw is one hashing round: it takes the MinHash of each zone's
n-grams, and the bitwise majority of three MinHashes forms a block. Two lines share a MinHash with probability equal
to the Jaccard similarity of that zone's n-grams, which determines the number of draws needed for a given fraction
of ``changed`` characters. Unrelated lines share many n-grams, but rarely in the same zones.
"""

import math
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.arrays import splitmix64, bucket_by_size, lengths_to_offsets

_NGRAM_CHARS = 6
_NUM_ZONES = 12
_VOTERS = 3
# Target false negative rate used to size the number of draws, assuming all allowed edits occur at random positions.
_MISS_PROBABILITY = 0.05
_HASH_BATCH_SIZE = 1 << 16
_CHAR_FACTORS = (splitmix64(np.arange(_NGRAM_CHARS)) >> 32 | 1).astype(np.uint32)


def draws_needed(changed: Fraction) -> range:
    """Return the draw indices needed for a fraction of ``changed`` characters, strictly between 0 and 0.5."""
    unchanged_prob = float(1 - changed) ** _ngram_width(changed)
    collision_prob = (unchanged_prob / (2 - unchanged_prob)) ** _VOTERS
    return range(
        math.ceil(
            math.log(_MISS_PROBABILITY)
            / math.log1p(-collision_prob)
            * _VOTERS
            / _NUM_ZONES
        )
    )


def compute_ngram_blocks(
    lines: list[str], changed: Fraction, draws: range
) -> np.ndarray:
    """Return one row of blocks per line for the given ``draws``. Lines need at least one character per zone."""
    seeds = splitmix64(np.arange(_NUM_ZONES) + np.array(draws)[:, None] * _NUM_ZONES)
    factors = (seeds[:, 0] >> 32 | 1).astype(np.uint32)
    zone_groups = np.split(
        np.argsort(seeds) + np.arange(len(draws))[:, None] * _NUM_ZONES, _VOTERS, axis=1
    )
    width = _ngram_width(changed)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    # Pad the trailing n-grams of each line with newlines.
    text = ("\n" * width).join([*lines, "\n" * (lengths.max(initial=0) // _NUM_ZONES)])
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    bounds = (
        lengths_to_offsets(lengths + width)[:-1]
        + lengths * np.arange(_NUM_ZONES + 1)[:, None] // _NUM_ZONES
    )
    blocks = np.empty((len(lines), zone_groups[0].size), np.uint64)
    for rows in bucket_by_size(lengths, _HASH_BATCH_SIZE):
        minhashes = _min_hashes(
            _hash_zone_ngrams(code_points, bounds[:, rows], width), factors
        ).reshape(seeds.size, -1)
        first, second, third = (
            splitmix64(minhashes[group] + seeds.take(group)[..., None])
            for group in zone_groups
        )
        blocks[rows] = (
            (first & second | third & (first | second)).reshape(-1, len(rows)).T
        )
    return blocks


def _min_hashes(ngram_hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the MinHash of each column, with one row per hash multiplier in ``factors``."""
    minhashes = np.empty((len(factors), ngram_hashes.shape[1]), np.uint32)
    products = np.empty_like(ngram_hashes)
    for row, factor in zip(minhashes, factors):
        np.minimum.reduce(np.multiply(ngram_hashes, factor, out=products), out=row)
    return minhashes


def _ngram_width(changed: Fraction) -> int:
    """Return the n-gram width, capped at the mean distance between edits."""
    return min(_NGRAM_CHARS, int(1 / changed))


def _hash_zone_ngrams(
    code_points: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return one column of n-gram hashes per zone, ordered by zone index and then by line.

    Short zones are padded with their first n-gram. The longer axis is kept contiguous in memory for speed.
    """
    lengths = np.diff(bounds, axis=0).ravel()
    min_len, max_len = lengths.min(), lengths.max()
    chars = sliding_window_view(code_points, max_len + width - 1)[bounds[:-1].ravel()].T
    if len(lengths) > max_len:
        chars = np.ascontiguousarray(chars)
    hashes = np.zeros_like(chars[:max_len])
    shifted = np.empty_like(hashes)
    for offset, factor in enumerate(_CHAR_FACTORS[:width]):
        hashes += chars[offset : offset + max_len]
        hashes *= factor
        hashes ^= np.right_shift(hashes, 15, out=shifted)
    hashes[min_len:] = np.where(
        np.arange(min_len, max_len)[:, None] < lengths, hashes[min_len:], hashes[0]
    )
    return hashes
