"""Exact, vectorized check of whether pairs of lines are within an edit distance threshold.

An alignment with few edits stays in a narrow diagonal band, so this uses the banded bit-vector algorithm of
Hyyrö (2003). Each pair occupies a *bit field* in one big integer, so every step updates all pairs at once. The cost
per pair is quadratic in its length.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.arrays import bucket_by_size

_CHARS_PER_BATCH = 1 << 17
_COMPARISONS_PER_BATCH = 1 << 19


def filter_similar_pairs(
    lines: pa.Array, pairs: np.ndarray, changed: Fraction
) -> np.ndarray:
    """Keep the ``pairs`` whose edit distance is at most ``changed`` times the longer length, preserving order.

    Each pair is a row of two indices into ``lines``. The second line must be non-empty and no longer than the first.
    """
    lengths = (
        pc.utf8_length(lines.take(pairs.ravel()))
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, 2)
    )
    len_diffs = lengths[:, 0] - lengths[:, 1]
    max_edits = lengths[:, 0] * changed.numerator // changed.denominator
    keep_mask = len_diffs <= max_edits
    candidates = np.flatnonzero(keep_mask)
    for batch in map(
        candidates.take, bucket_by_size(lengths[candidates, 0], _CHARS_PER_BATCH)
    ):
        longer, shorter = (
            lines.take(indices).to_numpy(zero_copy_only=False)
            for indices in pairs[batch].T
        )
        keep_mask[batch] = (
            _banded_edit_distances(longer, shorter, len_diffs[batch], max_edits[batch])
            <= max_edits[batch]
        )
    return pairs[keep_mask]


def _banded_edit_distances(
    longer: np.ndarray,
    shorter: np.ndarray,
    len_diffs: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Compute the edit distance of each string pair. Distances above ``max_edits`` may be overestimated.

    Both strings are zero-padded, which adds no edits. The band starts ``margins`` diagonals before the main diagonal.
    Bit vectors use the paper's notation: ``vp`` and ``vn`` mark positive and negative vertical deltas, ``hp`` marks
    positive horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    margins = (max_edits - len_diffs) // 2
    n_steps = max(map(len, shorter))
    # Each bit field must fit either the band plus a zero guard bit that stops carries, or a step count.
    bits = np.arange(max(max_edits.max() + 1, n_steps.bit_length()) // 8 * 8 + 8)
    band_mask, lsb_mask = (
        _pack_bits(np.tile(flags, len(len_diffs)))
        for flags in (bits < bits[-1], bits == 0)
    )
    vn = _pack_bits(bits < margins[:, None])
    vp, d0_counts = band_mask ^ vn, 0

    left_padded = [
        " " * margin + line for margin, line in zip(margins.tolist(), longer)
    ]
    windows = sliding_window_view(
        _padded_code_points(left_padded, n_steps + bits[-1]), len(bits), axis=1
    ).swapaxes(0, 1)
    chars = _padded_code_points(shorter, n_steps).T[..., None]
    batch_size = _COMPARISONS_PER_BATCH // windows[0].size + 1
    for start in range(0, n_steps, batch_size):
        is_match = np.equal(
            windows[start : start + batch_size],
            chars[start : start + batch_size],
            order="C",
        )
        for packed in np.packbits(is_match, bitorder="little").reshape(
            len(is_match), -1
        ):
            match_mask = int.from_bytes(packed.tobytes(), "little")
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp = vn | (d0 | vp) ^ band_mask
            d0_shifted = d0 >> 1 & band_mask
            vp = d0 & vp | (d0_shifted | hp) ^ band_mask
            vn = d0_shifted & hp
            d0_counts += d0 & lsb_mask

    vp_bits, vn_bits, count_bits = (
        _unpack_bits(bit_vector, windows[0].shape) for bit_vector in (vp, vn, d0_counts)
    )
    first_diagonal_dist = (
        margins
        + n_steps
        - count_bits[:, : n_steps.bit_length()] @ (1 << bits[: n_steps.bit_length()])
    )
    return first_diagonal_dist + (
        (vp_bits - vn_bits) * (bits < (margins + len_diffs)[:, None])
    ).sum(axis=1)


def _padded_code_points(lines: np.ndarray | list[str], width: int) -> np.ndarray:
    """Return a zero-padded row of ``width`` code points for each line."""
    return np.array(lines, f"<U{width}").view("<u4").reshape(-1, width)


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _unpack_bits(bit_vector: int, shape: tuple[int, int]) -> np.ndarray:
    packed = np.frombuffer(
        bit_vector.to_bytes(shape[0] * shape[1] // 8, "little"), np.uint8
    )
    return np.unpackbits(packed, bitorder="little").view(np.int8).reshape(shape)
