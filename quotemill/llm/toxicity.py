"""Toxicity scoring with a convolutional network and per-language decision thresholds."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import splitmix64
from quotemill.llm.batches import map_texts, slice_batches
from quotemill.llm.convnet import ConvNetConfig, ConvNet
from quotemill.llm.documents import to_document_schema, row_key, map_column_values
from quotemill.llm.labelled import drop_conflicting_labels, stratified_sample
from quotemill.llm.logistic import calibrate, sigmoid
from quotemill.llm.normalise import normalise_texts
from quotemill.operators.key_filter import KeyFilter

DEFAULT_THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6)
_CALIBRATION_STRIDE = 5
_MIN_EXAMPLES = 10
_BINS_PER_LOGIT = 100
_EPSILON = 1e-15


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: a network, a linear calibration of its logits, and per-language thresholds."""

    net: ConvNet
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_bytes: int = 40 << 20,
        shape: ConvNetConfig = ConvNetConfig(),
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of untruncated text.

        ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic). A fifth of the sample is held out for
        calibration. Thresholds are tuned on all labelled documents not used to train the network, whether sampled
        or not. A language with fewer than ten such examples of either label keeps the default threshold.
        """
        keyed_docs = to_document_schema(docs).select(
            "doc_id", row_key(), "text", "lang"
        )
        sample = stratified_sample(
            keyed_docs, labels, max_rows, max_bytes, seed, text="text"
        )
        token_ids = [
            ids
            for batch in slice_batches(sample.rows.to_batches())
            for ids in _tokenize(batch["text"], shape.buckets)
        ]
        is_holdout = np.arange(1, len(token_ids) + 1) % _CALIBRATION_STRIDE == 0
        train_idx, holdout_idx = np.flatnonzero(~is_holdout), np.flatnonzero(is_holdout)
        if _has_both_labels(sample.labels[holdout_idx]):
            net = ConvNet.fit(
                [token_ids[i] for i in train_idx], sample.labels[train_idx], shape, seed
            )
            logits = net.logits([token_ids[i] for i in holdout_idx])
            model = cls(
                net,
                *calibrate(
                    logits, sample.labels[holdout_idx], sample.weights[holdout_idx]
                ),
                {},
            )
        else:
            train_idx = np.arange(len(token_ids))
            model = cls(
                ConvNet.fit(token_ids, sample.labels, shape, seed), 1.0, 0.0, {}
            )

        train_keys = docs.sparkSession.createDataFrame(
            pa.table({"row_key": sample.keys[train_idx]}), "row_key long"
        )
        valid_labels = drop_conflicting_labels(labels).withColumn(
            "doc_id", F.col("doc_id").cast("long")
        )
        _, labelled_docs = KeyFilter.of(valid_labels, ["doc_id"]).split(
            keyed_docs.filter(F.isnotnull("lang"))
        )
        validation_docs = labelled_docs.join(
            F.broadcast(train_keys), "row_key", "left_anti"
        )
        return replace(
            model, thresholds=model._thresholds(validation_docs, valid_labels)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, the ``threshold`` for its ``lang``, and ``flagged``.

        The score depends only on ``text``, and null text is scored as empty. Scores at or above the threshold are
        flagged. A null or missing language uses the default threshold. Rows are scored independently, regardless
        of id. Texts are never truncated, other columns are ignored, and empty input gives an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        docs = to_document_schema(docs)
        scored = map_texts(
            docs,
            lambda column: [broadcast_model.value._scores(column)],
            "score double",
            ["doc_id", "lang"],
        )
        with_threshold = scored.withColumn(
            "threshold", map_column_values("lang", self.thresholds, DEFAULT_THRESHOLD)
        )
        return with_threshold.withColumn(
            "flagged", F.col("score") >= F.col("threshold")
        ).drop("lang")

    def _thresholds(self, docs: DataFrame, labels: DataFrame) -> dict[str, float]:
        """Find the F1-optimal threshold for each language from its score histogram. Duplicate rows count once.

        Texts are scored before the join to the labels, so only the scores are shuffled.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        key_cols = ["doc_id", "row_key", "lang"]
        scored = map_texts(
            docs,
            lambda column: [broadcast_model.value._scores(column)],
            "score double",
            key_cols,
        )
        scored = scored.join(labels, "doc_id")
        # Equal-width bins in log-odds preserve resolution for scores very close to 0 or 1.
        log_odds = F.log(F.col("score") + _EPSILON) - F.log(
            1 - F.col("score") + _EPSILON
        )
        bins = scored.dropDuplicates(key_cols).groupBy(
            "lang", F.floor(log_odds * _BINS_PER_LOGIT)
        )
        bins = bins.agg(
            F.array(
                F.min("score"),
                F.max("score"),
                F.sum(1 - F.col("label")),
                F.sum("label"),
            ).alias("bin")
        )
        thresholds = {}
        for language, histogram in (
            bins.groupBy("lang").agg(F.collect_list("bin")).collect()
        ):
            min_scores, max_scores, clean_counts, toxic_counts = np.array(
                sorted(histogram)
            ).T
            if min(clean_counts.sum(), toxic_counts.sum()) >= _MIN_EXAMPLES:
                bin_ids = np.tile(np.arange(len(clean_counts)), 2)
                bin_labels = np.repeat([0, 1], len(clean_counts))
                cutoff = math.ceil(
                    find_best_threshold(
                        bin_ids,
                        bin_labels,
                        np.concatenate([clean_counts, toxic_counts]),
                    )
                )
                thresholds[language] = float(
                    (max_scores[cutoff - 1] + min_scores[cutoff]) / 2
                    if cutoff
                    else min_scores[0]
                )
        return thresholds

    def _scores(self, column: pa.Array) -> np.ndarray:
        return sigmoid(
            self.slope * self.net.logits(_tokenize(column, len(self.net.embeddings)))
            + self.intercept
        )


def find_best_threshold(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the threshold that maximises weighted F1, placed midway between the two adjacent scores."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    predicted_positives, true_positives = (
        np.cumsum(np.bincount(inverse, w)[::-1])[::-1]
        for w in (weights, weights * labels)
    )
    best_idx = np.argmax(true_positives / (predicted_positives + true_positives[0]))
    return float((unique_scores[best_idx] + unique_scores[max(best_idx - 1, 0)]) / 2)


def _has_both_labels(labels: np.ndarray) -> bool:
    return np.bincount(labels, minlength=2).min() >= _MIN_EXAMPLES


def _tokenize(column: pa.Array, num_buckets: int) -> list[np.ndarray]:
    """Return hashed word and prefix ids for each text. Prefixes help generalise to unseen forms of known words."""
    words = normalise_texts(column, keep_accents=True).terms()
    hashes = np.column_stack(
        [
            words.hashes(),
            *(splitmix64(words.cut(size).hashes() + size) for size in _STEM_BYTES),
        ]
    )
    return np.split(
        (1 + (hashes >> 32) * (num_buckets - 1) // (1 << 32)).astype(np.int32),
        words.offsets[1:-1],
    )
