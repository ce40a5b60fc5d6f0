"""Quality filtering by weak supervision.

Each rule (labelling function) votes that a text is good or bad, or abstains. Rule reliability is estimated from
agreement between rules alone, by expectation-maximisation in the model of Dawid and Skene, "Maximum Likelihood
Estimation of Observer Error-Rates Using the EM Algorithm" (1979). A text is then classified by its posterior
probability of being good, so a single failed rule does not automatically reject it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import to_document_schema
from quotemill.llm.signals import signal_ratio, text_signals
from quotemill.workspace import materialize

BAD, ABSTAIN, GOOD = 0, 1, 2
MIN_WORDS = 50

# Priors: a rule's vote distribution (BAD, ABSTAIN, GOOD) for bad and good texts, the class
# probabilities, and the weight of both priors as a pseudo-count of documents.
_PRIOR_VOTES = np.array([[0.5, 0.4, 0.1], [0.01, 0.49, 0.5]])
_PRIOR_CLASSES = np.array([0.2, 0.8])
_PRIOR_WEIGHT = 4.0
# Assume every rule votes randomly at this rate. Otherwise a rule with no observed errors would override all others.
_RANDOM_VOTE_RATE = 0.015
_MAX_STEPS = 200
_TOLERANCE = 1e-9


def make_voting_rule(is_bad: Column, is_good: Column | None = None) -> Column:
    """Build a rule that votes ``BAD`` if ``is_bad``, else ``GOOD`` if ``is_good``, and otherwise abstains."""
    vote = F.when(is_bad, BAD)
    return (vote if is_good is None else vote.when(is_good, GOOD)).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return :func:`text_signals` rules that flag excess symbols, all caps, menus, keyword stuffing and repetition."""
    letter_ratio = signal_ratio("n_letters", "word_chars")
    mean_word_length = signal_ratio("word_chars", "n_words")
    repeat_ratio = signal_ratio("n_repeat_words", "n_words")
    terminal_punct_ratio = signal_ratio("n_closed_lines", "n_lines")
    short_word_ratio = signal_ratio("n_short_words", "n_words")
    has_enough_words = F.col("n_words") >= 20
    return {
        "symbols": make_voting_rule(signal_ratio("n_symbols", "n_words") > 0.1),
        "letters": make_voting_rule(letter_ratio < 0.8, letter_ratio > 0.9),
        "capitals": make_voting_rule(signal_ratio("n_capitals", "n_letters") > 0.5),
        "word_length": make_voting_rule(~mean_word_length.between(3, 10)),
        "letter_words": make_voting_rule(
            signal_ratio("n_letter_words", "n_words") < 0.8
        ),
        "marked_words": make_voting_rule(
            has_enough_words & (signal_ratio("n_marked_words", "n_words") > 0.45)
        ),
        "function_words": make_voting_rule(
            has_enough_words & (short_word_ratio < 0.03), short_word_ratio > 0.15
        ),
        "closed_lines": make_voting_rule(
            terminal_punct_ratio < 0.2, terminal_punct_ratio > 0.6
        ),
        "duplicate_lines": make_voting_rule(
            signal_ratio("n_dup_lines", "n_lines") > 0.4
        ),
        "repeated_phrases": make_voting_rule(repeat_ratio > 0.5, repeat_ratio < 0.2),
        "echoes": make_voting_rule(signal_ratio("n_echoes", "n_words") > 0.2),
        "top_word": make_voting_rule(
            has_enough_words & (signal_ratio("n_top_word", "n_words") > 0.3)
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with class priors (bad, good) and conditional probabilities ``votes[rule, class, vote]``."""

    rules: Mapping[str, Column]
    classes: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(
        cls, signals: DataFrame, rules: Mapping[str, Column] | None = None
    ) -> "LabelModel":
        """Fit on all rows. Only vote pattern counts are collected to the driver: at most ``3 ** len(rules)`` rows."""
        rules = rules or default_rules()
        pattern_counts = signals.groupBy(
            *(rule.alias(f"vote_{i}") for i, rule in enumerate(rules.values()))
        ).count()
        table = np.array(sorted(pattern_counts.collect()), np.int64).reshape(
            -1, len(rules) + 1
        )
        return cls(
            rules, *_expectation_maximisation(np.eye(3)[table[:, :-1]], table[:, -1])
        )

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = self.votes * self.classes[:, None]
        p_correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        coverage = joint[:, :, [BAD, GOOD]].sum(axis=(1, 2))
        return dict(zip(self.rules, (p_correct / coverage).tolist()))

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, as an expression over the signal columns."""
        weights = np.log(self.votes[:, 1] / self.votes[:, 0]).tolist()
        log_likelihood_ratio = sum(
            F.get(F.lit(weight), rule)
            for weight, rule in zip(weights, self.rules.values())
        )
        return 1 / (
            1
            + F.exp(
                float(np.log(self.classes[0] / self.classes[1])) - log_likelihood_ratio
            )
        )

    def judge(self, signals: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add the ``base_failed``, ``quality_probability`` and ``kept`` columns.

        A text fails the base check if it has fewer than 50 words or more than half of them are in repeated phrases.
        """
        base_failed = (F.col("n_words") < MIN_WORDS) | (
            2 * F.col("n_repeat_words") > F.col("n_words")
        )
        scored = signals.withColumns(
            {"base_failed": base_failed, "quality_probability": self.probability()}
        )
        return scored.withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
        )


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Fit a label model on ``docs`` and return each ``doc_id`` with the signals and prediction for its ``text``.

    Null or empty text fails the base check. Duplicate rows and null ids are scored like any other row.
    ``min_probability`` is inclusive. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    signals = materialize(text_signals(docs))
    return LabelModel.fit(signals, rules).judge(signals, min_probability)


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`. Scans the texts twice to avoid shuffling them."""
    docs = to_document_schema(docs)
    model = LabelModel.fit(text_signals(docs, keep=()), rules)
    return (
        model.judge(text_signals(docs, keep=docs.columns), min_probability)
        .filter("kept")
        .select(docs.columns)
    )


def _expectation_maximisation(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate class and vote probabilities from one-hot ``patterns[pattern, rule, vote]`` and their ``counts``."""
    class_probs = _PRIOR_CLASSES
    vote_probs = np.tile(_PRIOR_VOTES, (patterns.shape[1], 1, 1))
    for _ in range(_MAX_STEPS):
        joint = class_probs * np.exp(
            np.einsum("prv,rcv->pc", patterns, np.log(vote_probs))
        )
        expected_counts = joint / joint.sum(axis=1, keepdims=True) * counts[:, None]
        class_counts = expected_counts.sum(axis=0)
        class_probs = (class_counts + _PRIOR_WEIGHT * _PRIOR_CLASSES) / (
            class_counts.sum() + _PRIOR_WEIGHT
        )
        vote_counts = (
            np.einsum("prv,pc->rcv", patterns, expected_counts)
            + _PRIOR_WEIGHT * _PRIOR_VOTES
        )
        prev_vote_probs = vote_probs
        vote_probs = (1 - _RANDOM_VOTE_RATE) * vote_counts / vote_counts.sum(
            axis=2, keepdims=True
        ) + _RANDOM_VOTE_RATE / 3
        if np.abs(vote_probs - prev_vote_probs).max() < _TOLERANCE:
            break
    return class_probs, vote_probs
