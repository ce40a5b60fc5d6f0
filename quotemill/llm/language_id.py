"""Language identification using rank-order profiles.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent character n-grams of a language or a text in descending order of frequency. Each text is
assigned the language whose profile has the smallest out-of-place distance from its own.

Each n-gram of one to three characters is packed into 48 bits, leaving 16 for the text or language index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    count_values,
    merge_counts,
    lengths_to_offsets,
    local_positions,
    segmented_reduce,
)
from quotemill.llm.batches import (
    SLICE_BYTES,
    Columns,
    preaggregate_counts,
    map_batches,
    map_texts,
    slice_batches,
)
from quotemill.llm.normalise import code_points, letter_table
from quotemill.llm.texts import SPACE, Texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_NGRAM_BITS = 48
_NGRAM_MASK = np.uint64((1 << _NGRAM_BITS) - 1)
# Letters that do not fit in 16 bits are mapped into the Unicode surrogate range, where they may collide.
_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams by descending frequency, and the distance penalty for an n-gram not in a profile."""

    profiles: dict[str, np.ndarray]
    penalty: int

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 1000) -> "LanguageProfiles":
        """Fit profiles of ``size`` n-grams on every ``text`` with a non-null ``lang``, breaking ties by code point."""
        labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
        languages = sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {MAX_LANGUAGES} values, which cannot all be languages"
            )
        partial_counts = map_batches(
            labelled,
            lambda batches: _count_by_language(batches, languages),
            "key long, n long",
        )
        counts = partial_counts.groupBy("key").agg(F.sum("n").alias("n"))
        rank_window = Window.partitionBy(F.shiftright("key", _NGRAM_BITS)).orderBy(
            F.desc("n"), "key"
        )
        top_ngrams = counts.select(
            "key", F.row_number().over(rank_window).alias("rank")
        ).filter(F.col("rank") <= size)
        keys = top_ngrams.toArrow().sort_by("rank")["key"].to_numpy().view(np.uint64)
        return cls(
            {
                language: keys[keys >> _NGRAM_BITS == i] & _NGRAM_MASK
                for i, language in enumerate(languages)
            },
            size,
        )

    def identify(self, docs: DataFrame, size: int = 300) -> DataFrame:
        """Predict each row's language from the top ``size`` n-grams of its ``text``.

        Returns ``doc_id``, ``lang_pred``, ``score`` and ``margin``. The score ranges from 1 for an identical profile
        to 0 for no overlap, and ``margin`` is the gap to the second-best score. Ties go to the first language by name.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if no languages were fitted.
        Rows are scored independently, regardless of id. Texts are never truncated, other columns are ignored, and
        empty input returns an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, margin double"
        return map_texts(
            docs,
            lambda column: broadcast_model.value._nearest(column, size),
            schema,
            keep=["doc_id"],
        )

    def _nearest(self, column: pa.Array, size: int) -> Columns:
        ngrams, offsets = _build_text_profiles(column, size)
        unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        text_ranks = local_positions(offsets)
        max_distances = self.penalty * np.diff(offsets)
        # Pad with two rows of zeros so that a best and a second-best score always exist.
        scores = np.zeros((len(self.profiles) + 2, len(column)))
        for language_scores, profile in zip(scores, self.profiles.values()):
            _, ngram_indices, profile_indices = np.intersect1d(
                unique_ngrams, profile, assume_unique=True, return_indices=True
            )
            profile_ranks = np.full(len(unique_ngrams), size + self.penalty)
            profile_ranks[ngram_indices] = profile_indices
            rank_distances = np.minimum(
                np.abs(profile_ranks[inverse_indices] - text_ranks), self.penalty
            )
            language_scores[:] = (
                max_distances - segmented_reduce(rank_distances, offsets)
            ) / np.maximum(max_distances, 1)
        predictions = np.array([*self.profiles, UNDETERMINED], object)[
            scores.argmax(axis=0)
        ]
        second_best, best = np.sort(scores, axis=0)[-2:]
        return [
            np.where(max_distances > 0, predictions, UNDETERMINED),
            best,
            best - second_best,
        ]


def _count_by_language(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[Columns]:
    language_array = pa.array(languages, pa.string())
    batch_counts = (
        _count_ngrams(
            batch["text"], pc.index_in(batch["lang"], language_array).to_numpy()
        )
        for batch in slice_batches(batches)
    )
    for keys, counts in preaggregate_counts(batch_counts):
        yield [keys.view(np.int64), counts]


def _count_ngrams(
    column: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count (group id, n-gram) pairs, given one entry in ``group_ids`` per text. Words are padded with a space."""
    codepoints, offsets = code_points(Texts.of(column))
    letters = letter_table().take(codepoints)
    non_bmp_indices = np.flatnonzero(letters >> 16)
    letters[non_bmp_indices] = _SURROGATE_CODE_POINTS.start + letters[
        non_bmp_indices
    ] % len(_SURROGATE_CODE_POINTS)
    letters = np.pad(letters.astype(np.uint16), 1, constant_values=SPACE)
    char_group_ids = np.repeat(group_ids.astype(np.uint16), np.diff(offsets))
    merged_counts = []
    for start in range(0, len(codepoints), 2 * SLICE_BYTES):
        codes = letters[start : start + 2 * SLICE_BYTES + 2].astype(np.uint64)
        key_prefixes = (
            char_group_ids[start : start + 2 * SLICE_BYTES].astype(np.uint64)
            << _NGRAM_BITS
        )
        prev_chars = codes[:-2]
        chars = codes[1:-1]
        next_chars = codes[2:]
        bigram_codes = prev_chars << 16 | chars
        is_letter = chars != SPACE
        unigrams = (key_prefixes | chars)[is_letter]
        bigrams = (key_prefixes | bigram_codes)[is_letter | (prev_chars != SPACE)]
        trigrams = (key_prefixes | bigram_codes << 16 | next_chars)[is_letter]
        merged_counts = [
            merge_counts(
                [
                    *merged_counts,
                    count_values(np.concatenate([unigrams, bigrams, trigrams])),
                ]
            )
        ]
    return merged_counts[0]


def _build_text_profiles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``size`` most frequent n-grams of each text and their offsets."""
    keys, counts = _count_ngrams(column, np.arange(len(column)))
    text_indices = (keys >> _NGRAM_BITS).view(np.int64)
    ranked_ngrams = (
        keys[np.argsort((text_indices << 32) - counts, kind="stable")] & _NGRAM_MASK
    )
    lengths = np.bincount(text_indices, minlength=len(column))
    return ranked_ngrams[
        local_positions(lengths_to_offsets(lengths)) < size
    ], lengths_to_offsets(np.minimum(lengths, size))
