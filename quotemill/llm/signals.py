"""Language-agnostic quality signals, computed as counts over the full text of each document."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    duplicate_mask,
    parent_indices,
    segmented_reduce,
    run_offsets,
)
from quotemill.llm.batches import map_texts
from quotemill.llm.texts import Spans, Texts, in_range, is_one_of, word_ngram_hashes

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a 3-word window that occurs more than once",
    "n_letters": "ASCII letters and code points beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines whose last word ends as a sentence does",
    "n_letter_words": "words that begin or end with a letter",
    "n_short_words": "words of up to three bytes that end with a letter, as most function words do",
    "n_marked_words": "words that end with neither a letter nor a digit",
    "n_echoes": "words that equal the word before",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the commonest word",
}

_SYMBOLS = "#*$%&|<>"
_SENTENCE_ENDS = ".!?\"')"
_REPEAT_NGRAM_WIDTH = 3


def text_signals(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute ``SIGNALS`` from ``text``, passing through the ``keep`` columns. Null or empty text yields all zeros."""
    return map_texts(
        docs, _count_signals, ", ".join(f"{name} long" for name in SIGNALS), keep
    )


def signal_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two signals, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def _count_signals(column: pa.Array) -> list[np.ndarray]:
    texts = Texts.of(column)
    words = texts.words()
    counts = (
        _character_counts(texts, words)
        | _line_counts(texts, words)
        | _shape_counts(words)
        | _repeat_counts(words)
    )
    return [counts[name] for name in SIGNALS]


def _is_letter(data: np.ndarray) -> np.ndarray:
    return in_range(data | np.uint8(0x20), "a", "z") | (data >= 0x80)


def _character_counts(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    continuation_bytes = texts.count(texts.data & np.uint8(0xC0) == 0x80)
    return {
        "word_chars": segmented_reduce(words.lengths(), words.offsets)
        - continuation_bytes,
        "n_letters": texts.count(_is_letter(texts.data)) - continuation_bytes,
        "n_capitals": texts.count(in_range(texts.data, "A", "Z")),
        "n_symbols": texts.count(is_one_of(texts.data, _SYMBOLS)),
    }


def _line_counts(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    all_lines = texts.lines()
    cumulative_word_counts = np.searchsorted(words.starts, all_lines.ends)
    has_words = np.diff(cumulative_word_counts, prepend=0) > 0
    lines = texts.spans(all_lines.starts[has_words], all_lines.ends[has_words])
    last_bytes = texts.data[words.ends[cumulative_word_counts[has_words] - 1] - 1]
    return {
        "n_lines": lines.counts(),
        "n_closed_lines": segmented_reduce(
            is_one_of(last_bytes, _SENTENCE_ENDS), lines.offsets
        ),
        "n_dup_lines": segmented_reduce(
            duplicate_mask(lines.hashes(), parent_indices(lines.offsets)), lines.offsets
        ),
    }


def _shape_counts(words: Spans) -> dict[str, np.ndarray]:
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    ends_with_letter = _is_letter(last_bytes)
    return {
        "n_words": words.counts(),
        "n_letter_words": segmented_reduce(
            _is_letter(first_bytes) | ends_with_letter, words.offsets
        ),
        "n_short_words": segmented_reduce(
            ends_with_letter & (words.lengths() <= 3), words.offsets
        ),
        "n_marked_words": segmented_reduce(
            ~(ends_with_letter | in_range(last_bytes, "0", "9")), words.offsets
        ),
    }


def _repeat_counts(words: Spans) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    text_indices = parent_indices(words.offsets)
    ngram_hashes, is_complete = word_ngram_hashes(
        hashes, words.offsets, _REPEAT_NGRAM_WIDTH
    )
    starts = np.flatnonzero(is_complete)
    repeated_starts = starts[
        duplicate_mask(ngram_hashes[starts], text_indices[starts], first_too=True)
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_WIDTH)] = True

    # A slice has fewer than 2**16 texts, so (text, word) packs into a 64-bit key and one sort groups each text's words.
    keys = text_indices.view(np.uint64) << 48 | hashes >> 16
    is_adjacent_duplicate = np.append(keys[1:] == keys[:-1], False)[: len(keys)]
    runs = run_offsets(np.sort(keys))
    text_run_offsets = np.searchsorted(runs, words.offsets)
    return {
        "n_repeat_words": segmented_reduce(is_repeated, words.offsets),
        "n_echoes": segmented_reduce(is_adjacent_duplicate, words.offsets),
        "n_distinct_words": np.diff(text_run_offsets),
        "n_top_word": segmented_reduce(np.diff(runs), text_run_offsets, np.maximum),
    }
