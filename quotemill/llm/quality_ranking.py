"""Quality classifier trained on pairwise preferences.

The Bradley-Terry model assigns each text a strength, here a linear function of its signals. The probability that
one text is preferred to another is the logistic function of their strength difference. The model yields a ranking
but no decision threshold, so the threshold is set at a quantile of the corpus-wide strength distribution.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import row_key
from quotemill.llm.labelled import stratified_sample
from quotemill.llm.logistic import calibrate, fit_logistic, sigmoid
from quotemill.llm.signals import signal_ratio, text_signals
from quotemill.workspace import materialize

_RATIO_SIGNALS = {
    "n_words": (
        "n_symbols n_repeat_words n_letter_words n_short_words n_marked_words n_echoes n_distinct_words n_top_word"
    ),
    "word_chars": "n_letters n_capitals n_words",
    "n_lines": "n_dup_lines n_closed_lines",
}
_RIDGE = 0.01
# Bin width of the strength histogram. Every feature is in [0, 1], so the number of bins stays small.
_STEP = 1 / 256


def build_feature_columns() -> list[Column]:
    """Build the model features: ratios of :func:`text_signals` and an inverse-length feature, all in [0, 1]."""
    ratios = [
        signal_ratio(numerator, denominator)
        for denominator, numerators in _RATIO_SIGNALS.items()
        for numerator in numerators.split()
    ]
    return [
        *(F.least(F.coalesce(ratio, F.lit(0.0)), F.lit(1.0)) for ratio in ratios),
        1 / F.sqrt(F.col("n_words") + 1),
    ]


def fit_bradley_terry(preferred: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    """Fit feature weights from the preferred and rejected feature vectors of each pair."""
    ones = np.ones(len(preferred))
    return fit_logistic(preferred - rejected, ones, ones, _RIDGE)


@dataclass(frozen=True)
class QualityRanker:
    """Weights for :func:`build_feature_columns`, with a linear calibration from strength to log-odds of being good."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        signals: DataFrame,
        labels: DataFrame,
        max_rows: int = 40_000,
        min_pairs_per_row: int = 4,
        seed: int = 0,
    ) -> "QualityRanker":
        """Fit on at most ``max_rows`` labelled rows.

        Each row is paired with at least ``min_pairs_per_row`` rows of the opposite label.
        """
        features_df = signals.select(
            "doc_id",
            "row_key",
            *(
                feature.alias(f"x{i}")
                for i, feature in enumerate(build_feature_columns())
            ),
        )
        sample = stratified_sample(
            features_df, labels, max_rows, max_bytes=0, seed=seed
        )
        features = np.column_stack(
            [column.to_numpy() for column in sample.rows.columns]
        )
        positives = features[sample.labels == 1]
        negatives = features[sample.labels == 0]
        num_pairs = (
            min_pairs_per_row * max(len(positives), len(negatives))
            if len(positives) and len(negatives)
            else 0
        )
        rng = np.random.default_rng(seed)
        weights = fit_bradley_terry(
            *(
                rows[rng.permutation(num_pairs) % max(len(rows), 1)]
                for rows in (positives, negatives)
            )
        )
        return cls(
            weights, *calibrate(features @ weights, sample.labels, sample.weights)
        )

    def strength(self) -> Column:
        """Return the Bradley-Terry strength as an expression over the signal columns."""
        return sum(
            weight * feature
            for weight, feature in zip(self.weights.tolist(), build_feature_columns())
        )

    def cut(self, signals: DataFrame, quantile: float | None = None) -> float:
        """Return the strength threshold at the given ``quantile``, or as close to it as ties allow.

        ``quantile`` defaults to the fraction of rows that the model expects to be low quality.
        """
        histogram = (
            signals.groupBy(F.round(self.strength() / _STEP).alias("step"))
            .count()
            .toArrow()
            .sort_by("step")
        )
        if not len(histogram):
            return 0.0
        strengths = histogram["step"].to_numpy() * _STEP
        counts = histogram["count"].to_numpy()
        if quantile is None:
            quantile = np.average(
                1 - sigmoid(self.slope * strengths + self.intercept), weights=counts
            )
        thresholds = np.concatenate(
            [
                strengths[:1] - _STEP,
                (strengths[:-1] + strengths[1:]) / 2,
                strengths[-1:] + _STEP,
            ]
        )
        cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
        return float(thresholds[np.abs(cdf - quantile).argmin()])


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    pass_score: float = 0.5,
    max_rows: int = 40_000,
) -> DataFrame:
    """Score each row's ``text`` and return ``doc_id``, ``strength``, ``score`` and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``label`` columns, with 1 preferred to 0; training uses at most ``max_rows`` rows. The
    score increases with strength from 0 to 1 and equals ``pass_score`` at the threshold (see :meth:`QualityRanker.cut`).

    Null text is scored as empty. Identical texts get the same score regardless of id, so they are kept or dropped
    together. If either class is missing there are no training pairs, and all texts tie. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    signals = materialize(
        text_signals(
            docs.select("doc_id", "text", row_key()), keep=["doc_id", "row_key"]
        )
    )
    ranker = QualityRanker.fit(signals, labels, max_rows)
    logit_offset = math.log(pass_score / (1 - pass_score)) - ranker.cut(
        signals, quantile
    )
    scored = signals.select("doc_id", ranker.strength().alias("strength"))
    scored = scored.withColumn(
        "score", 1 / (1 + F.exp(-(F.col("strength") + logit_offset)))
    )
    return scored.withColumn("kept", F.col("score") >= pass_score)
