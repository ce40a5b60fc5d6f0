"""Vectorised splitting and hashing of the words and lines in a text batch, without per-token Python objects."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    local_positions,
    segmented_reduce,
)

NEWLINE = ord("\n")
SPACE = ord(" ")

_THREE_BYTE_LEAD = 0xE0
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_CHUNK_BYTES + 1)], np.uint64
)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of ASCII ``characters``."""
    mask = np.zeros(len(data), bool)
    for code in characters.encode():
        mask |= data == code
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: U+0020, and U+0009 to U+000D."""
    return (data == SPACE) | in_range(data, "\t", "\r")


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``data``, such as words. The spans of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def lengths(self) -> np.ndarray:
        """Return the length of each span in bytes."""
        return self.ends - self.starts

    def cut(self, length: int) -> "Spans":
        """Truncate each span to at most ``length`` bytes."""
        return replace(self, ends=np.minimum(self.ends, self.starts + length))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(_CHUNK_BYTES, np.uint8)])
        chunk_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.lengths()
        hashes = splitmix64(
            chunk_view[self.starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )

        long_spans = np.flatnonzero(lengths > _CHUNK_BYTES)
        tail_offsets = lengths_to_offsets((lengths[long_spans] - 1) // _CHUNK_BYTES)
        span_ids = long_spans[parent_indices(tail_offsets)]
        byte_offsets = (local_positions(tail_offsets) + 1) * _CHUNK_BYTES
        chunks = (
            chunk_view[self.starts[span_ids] + byte_offsets]
            & _CHUNK_MASKS[np.minimum(lengths[span_ids] - byte_offsets, _CHUNK_BYTES)]
        )
        hashes[long_spans] += segmented_reduce(
            splitmix64(chunks ^ splitmix64(byte_offsets)), tail_offsets
        )
        return splitmix64(hashes + lengths.view(np.uint64))


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer. Each is newline-terminated so that words never cross text boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def ascii_lower(self) -> "Texts":
        """Lowercase A to Z, leaving all other characters unchanged."""
        return replace(
            self,
            data=self.data
            + in_range(self.data, "A", "Z") * np.uint8(ord("a") - ord("A")),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segmented_reduce(mask, self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build spans from ``starts`` and ``ends``. ``starts`` must be in ascending order."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def terms(self) -> Spans:
        """Split on whitespace and before each character from U+0800 up, as most such scripts do not use spaces."""
        space_mask = is_space(self.data)
        boundaries = np.flatnonzero(
            np.diff(space_mask, prepend=True) | (self.data >= _THREE_BYTE_LEAD)
        )
        start_indices = np.flatnonzero(~space_mask[boundaries])
        return self.spans(boundaries[start_indices], boundaries[start_indices + 1])

    def lines(self) -> Spans:
        """Split the texts on line feeds, keeping empty lines."""
        ends = np.flatnonzero(self.data == NEWLINE)
        return self.spans(np.concatenate([[0], ends + 1])[:-1], ends)


def word_ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of the n-grams with all ``width`` words."""
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    ngrams = hashes.copy()
    for step in range(1, width):
        np.copyto(
            ngrams[:-step],
            splitmix64(ngrams[:-step]) + hashes[step:],
            where=remaining_words[:-step] > step,
        )
    return ngrams, remaining_words >= width
