"""Text likelihood scoring with a hidden Markov language model (HMM).

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. All training
tokens are counted, and the frequent ones get their own HMM symbol. The rest share a single symbol,
whose probability is split among them in proportion to their smoothed counts, so the model assigns
a proper probability to every text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    count_values,
    lengths_to_offsets,
    segmented_reduce,
    to_list_array,
)
from quotemill.llm.batches import (
    Columns,
    preaggregate_counts,
    map_batches,
    map_texts,
    slice_batches,
)
from quotemill.llm.documents import row_key
from quotemill.llm.hidden_markov import END, HiddenMarkov
from quotemill.llm.texts import Texts
from quotemill.operators.joins import split_join
from quotemill.workspace import materialize, eager_shuffle_cleanup, release

RARE_SYMBOL = 1
SMOOTHING = 0.5

_END_TOKEN = 0
_SYMBOL_TYPE = np.dtype("<u2")
_MIN_SYMBOL_COUNT = 3


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts, end token first. The first ``symbols - 1`` have their own symbol.

    ``total`` and ``distinct`` cover all training tokens, including out-of-vocabulary (OOV) ones.
    """

    tokens: np.ndarray
    counts: np.ndarray
    symbols: int
    total: int
    distinct: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each token, or -1 for OOV tokens."""
        return self._index.get_indexer(tokens)

    def symbols_of(self, ranks: np.ndarray) -> np.ndarray:
        """Map token :meth:`ranks` to HMM symbols."""
        is_rare = (ranks < 0) | (ranks >= self.symbols - 1)
        return np.where(is_rare, RARE_SYMBOL, ranks + (ranks > 0)).astype(_SYMBOL_TYPE)

    def frequencies(self) -> np.ndarray:
        """Return the smoothed count of each symbol. The count for ``RARE_SYMBOL`` includes one unseen token."""
        smoothed_counts = self.counts[: self.symbols - 1] + SMOOTHING
        return np.insert(
            smoothed_counts,
            RARE_SYMBOL,
            max(self.smoothed_total() - smoothed_counts.sum(), SMOOTHING),
        )

    def smoothed_total(self) -> float:
        """Return the sum of the smoothed counts of all training tokens plus one unseen token."""
        return self.total + SMOOTHING * (self.distinct + 1)


@dataclass(frozen=True)
class LanguageModel:
    """An HMM, its broadcast :class:`Vocabulary`, and a DataFrame of counts for the remaining long-tail tokens."""

    markov: HiddenMarkov
    vocabulary: Broadcast
    tail: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        iterations: int = 5,
        max_symbols: int = 1 << 15,
        max_broadcast_tokens: int = 1 << 19,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on every ``text`` in ``docs``. Each Baum-Welch iteration aggregates expected counts across partitions.

        ``max_symbols`` limits the HMM size. ``max_broadcast_tokens`` limits the vocabulary broadcast to executors; counts
        for rarer tokens are looked up with a join. Null texts are treated as empty, and rows are not deduplicated.
        """
        if not 2 <= max_symbols <= 1 << 16:
            raise ValueError("max_symbols must be from 2 to 65536")
        spark = docs.sparkSession
        texts = docs.select("text")
        with eager_shuffle_cleanup(spark):
            partial_counts = map_batches(texts, _count_tokens, "token long, n long")
            counts = materialize(
                partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
            )
            vocabulary, tail_counts = _split_vocabulary(
                counts, max_symbols, max_broadcast_tokens
            )
            broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
            encoded = materialize(
                map_batches(
                    texts,
                    lambda batches: _encode(batches, broadcast_vocab.value),
                    "symbols binary",
                )
            )
            hmm = HiddenMarkov.initial(vocabulary.frequencies(), states, seed)
            for _ in range(iterations):
                hmm = HiddenMarkov.from_counts(
                    _expected_counts(encoded, hmm), vocabulary.frequencies()
                )
            release(encoded)
        return cls(hmm, broadcast_vocab, tail_counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's ``text``, returning ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities.

        ``score`` and the derived ``perplexity`` come from the HMM; ``base_score`` uses only smoothed unigram counts.
        A null or empty text consists of just the end token. Duplicate rows and null ids each produce an output row.
        Texts are never truncated, other columns are ignored, and empty input returns an empty result.
        """
        broadcast_vocab = self.vocabulary
        broadcast_hmm = docs.sparkSession.sparkContext.broadcast(self.markov)
        schema = "n_tokens long, n_known long, base_score double, score double, unlisted array<long>"

        def score_batch(column: pa.Array) -> Columns:
            return _score(column, broadcast_vocab.value, broadcast_hmm.value)

        keyed = docs.select("doc_id", row_key(), "text")
        scored = materialize(
            map_texts(keyed, score_batch, schema, keep=["doc_id", "row_key"])
        )
        # OOV tokens were scored as unseen, so correct them using the long-tail counts. Duplicate rows share a
        # row_key and inflate its sums, so divide by the number of copies.
        oov_tokens = scored.select(
            "row_key", F.posexplode("unlisted").alias("place", "token")
        )
        n_copies = F.count_if(F.col("place") == 0)
        corrections = (
            split_join(oov_tokens, self.tail, ["token"], "left")
            .groupBy("row_key")
            .agg(
                (F.count("n") / n_copies).cast("long").alias("found"),
                (F.sum(F.log10((F.col("n") + SMOOTHING) / SMOOTHING)) / n_copies).alias(
                    "gain"
                ),
            )
        )
        joined = split_join(
            scored.drop("unlisted"), corrections, ["row_key"], "left"
        ).fillna(0, ["found", "gain"])
        corrected = joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("found")).alias("n_known"),
            *(
                (F.col(name) + F.col("gain")).alias(name)
                for name in ("base_score", "score")
            ),
        )
        return corrected.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of each text and their offsets."""
    words = Texts.of(column).ascii_lower().words()
    return np.insert(
        words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN
    ), lengths_to_offsets(words.counts() + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return preaggregate_counts(
        count_values(_hash_tokens(batch["text"])[0]) for batch in slice_batches(batches)
    )


def _split_vocabulary(
    counts: DataFrame, max_symbols: int, max_tokens: int
) -> tuple[Vocabulary, DataFrame]:
    """Split token counts into a vocabulary of up to ``max_tokens`` most frequent words and a DataFrame of the rest.

    The cutoff comes from a histogram of token frequencies, which has fewer than sqrt(2n) rows for n tokens.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies = histogram["n"].to_numpy()
    bin_counts = histogram["count"].to_numpy()
    max_tail_count = int(frequencies[np.cumsum(bin_counts) > max_tokens].max(initial=0))
    is_in_vocab = (F.col("n") > max_tail_count) | (F.col("token") == _END_TOKEN)
    vocab_table = (
        counts.where(is_in_vocab)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    tokens = vocab_table["token"].to_numpy()
    token_counts = vocab_table["n"].to_numpy()
    is_word = tokens != _END_TOKEN
    vocabulary = Vocabulary(
        tokens=np.insert(tokens[is_word], END, _END_TOKEN),
        counts=np.insert(token_counts[is_word], END, token_counts[~is_word].sum()),
        symbols=min(
            max_symbols,
            2 + np.count_nonzero(token_counts[is_word] >= _MIN_SYMBOL_COUNT),
        ),
        total=int(frequencies @ bin_counts),
        distinct=int(bin_counts.sum()),
    )
    return vocabulary, counts.where(~is_in_vocab)


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        tokens, offsets = _hash_tokens(batch["text"])
        symbols = vocabulary.symbols_of(vocabulary.ranks(tokens))
        yield [[sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])]]


def _expected_counts(encoded: DataFrame, hmm: HiddenMarkov) -> np.ndarray:
    """Run the E-step: accumulate expected counts per partition, then sum the matrices column by column in Spark."""
    n_states, n_symbols = hmm.emissions.shape
    broadcast_hmm = encoded.sparkSession.sparkContext.broadcast(hmm)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((n_states, n_states + n_symbols))
        for batch in slice_batches(batches, "symbols"):
            counts += broadcast_hmm.value.expected_counts(
                np.frombuffer(b"".join(batch["symbols"].to_pylist()), _SYMBOL_TYPE)
            )
        nonzero_indices = np.flatnonzero(counts.any(axis=0))
        yield [nonzero_indices, *counts[:, nonzero_indices]]

    state_columns = [f"state_{state}" for state in range(n_states)]
    partial_counts = map_batches(
        encoded,
        count_partition,
        ", ".join(["outcome long", *(f"{name} double" for name in state_columns)]),
    )
    aggregated = partial_counts.groupBy("outcome").sum(*state_columns).toArrow()
    broadcast_hmm.destroy()
    total_counts = np.zeros((n_states, n_states + n_symbols))
    total_counts[:, aggregated["outcome"].to_numpy()] = [
        column.to_numpy() for column in aggregated.columns[1:]
    ]
    return total_counts


def _score(column: pa.Array, vocabulary: Vocabulary, hmm: HiddenMarkov) -> Columns:
    tokens, offsets = _hash_tokens(column)
    ranks = vocabulary.ranks(tokens)
    symbols = vocabulary.symbols_of(ranks)
    is_oov = ranks < 0
    counts = np.where(is_oov, 0, vocabulary.counts[ranks])
    log_counts = np.log10(counts + SMOOTHING)
    log_prob_given_symbol = np.where(
        symbols == RARE_SYMBOL,
        log_counts - math.log10(vocabulary.frequencies()[RARE_SYMBOL]),
        0,
    )
    return [
        np.diff(offsets),
        segmented_reduce(counts > 0, offsets),
        segmented_reduce(log_counts - math.log10(vocabulary.smoothed_total()), offsets),
        segmented_reduce(
            hmm.log10_probabilities(symbols) + log_prob_given_symbol, offsets
        ),
        to_list_array(
            tokens[is_oov], lengths_to_offsets(segmented_reduce(is_oov, offsets))
        ),
    ]
