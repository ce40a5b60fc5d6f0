"""NumPy helpers for ragged arrays: many short sequences stored in one flat array and delimited by ``offsets``."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# SplitMix64 generator constants.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to ``uint64`` with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + _INCREMENT
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``, ``step`` apart."""
    offsets = lengths_to_offsets(counts)
    ranges = np.repeat(starts - offsets[:-1] * step, counts)
    ranges += np.arange(0, offsets[-1] * step, step)
    return ranges


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose ``sizes`` sum to about ``limit``, exceeding it by at most one item."""
    return [
        slice(start, end)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def bucket_by_size(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Bucket the indices of ``sizes`` by similar size, then split each bucket with :func:`chunk_by_size`.

    Sizes must be positive. Within a chunk, the largest size is less than 1.5 times the smallest.
    """
    order = np.argsort(sizes)
    buckets = np.split(order, run_offsets(np.floor(np.log2(sizes[order]) * 2))[1:-1])
    return [
        indices[chunk]
        for indices in buckets
        for chunk in chunk_by_size(sizes[indices], limit)
    ]


def segmented_reduce(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each sequence with ``ufunc`` (sum by default). Empty sequences give zero; booleans count as 0 or 1."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.zeros(
        len(non_empty), np.int64 if values.dtype == bool else values.dtype
    )
    result[non_empty] = ufunc.reduceat(
        values,
        offsets[:-1][non_empty],
        dtype=np.int32 if values.dtype == bool else None,
    )
    return result


def duplicate_mask(
    hashes: np.ndarray, sequence_ids: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag hashes already seen in the same sequence. With ``first_too``, also flag their first occurrences."""
    return pd.Index(hashes ^ splitmix64(sequence_ids)).duplicated(
        keep=False if first_too else "first"
    )


def first_occurrences(
    hashes: np.ndarray, sequence_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of each hash's first occurrence in its sequence, and its count in that sequence."""
    codes = pd.factorize(hashes ^ splitmix64(sequence_ids))[0]
    return np.flatnonzero(
        np.diff(np.maximum.accumulate(codes), prepend=-1)
    ), np.bincount(codes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order, along with their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more :func:`count_values` results, summing the counts for each value."""
    if len(partial_counts) == 1:
        return partial_counts[0]
    values, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(values)
    offsets = run_offsets(values[order])
    return values[order[offsets[:-1]]], segmented_reduce(counts[order], offsets)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. ``uint64`` hashes are reinterpreted as signed because Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]
