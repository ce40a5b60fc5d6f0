"""Test the hidden Markov model against brute-force path enumeration, and token counts against the reference SQL."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from quotemill.definitions import sql_definition
from quotemill.llm.hidden_markov import END, HiddenMarkov
from quotemill.llm.language_model import LanguageModel
from quotemill.llm.queries import likelihood_scores
from tests.llm.support import (
    make_document,
    fold_of,
    make_df,
    make_documents,
    random_sentence,
    query,
)
from tests.support import assert_same_rows

FREQUENCIES = np.array([2.0, 5, 3, 1])
MODEL = HiddenMarkov.initial(FREQUENCIES, states=2, seed=1)
SEQUENCES = [[1, 2, 3, 1, END], [END], [3, 3, END], [2, 1, 1, 2, 3, END]]


def enumerate_state_paths(sequence):
    """Yield every state path from the start state, with its joint probability."""
    for states in itertools.product(range(3), repeat=len(sequence)):
        steps = list(zip((0, *states), states, sequence))
        yield steps, np.prod(
            [
                MODEL.transitions[a, b] * MODEL.emissions[b, symbol]
                for a, b, symbol in steps
            ]
        )


def test_likelihoods_and_expected_counts_match_path_enumeration():
    totals = [
        sum(prob for _, prob in enumerate_state_paths(sequence))
        for sequence in SEQUENCES
    ]
    expected = np.zeros((3, 7))
    for sequence, total in zip(SEQUENCES, totals):
        for steps, prob in enumerate_state_paths(sequence):
            for prev_state, state, symbol in steps:
                expected[prev_state, state] += prob / total
                expected[state, 3 + symbol] += prob / total
    symbols = np.concatenate(SEQUENCES)
    by_sequence = np.split(
        MODEL.log10_probabilities(symbols), np.cumsum(list(map(len, SEQUENCES)))[:-1]
    )
    assert [log_probs.sum() for log_probs in by_sequence] == pytest.approx(
        np.log10(totals)
    )
    assert MODEL.expected_counts(symbols) == pytest.approx(expected, abs=1e-9)


def test_long_sequence_likelihood_is_numerically_stable():
    symbols = np.append(np.random.default_rng(0).integers(1, 4, 30_000), END)
    forward, expected = np.eye(3)[0], 0.0
    for symbol in symbols:
        forward = forward @ MODEL.transitions * MODEL.emissions[:, symbol]
        expected += np.log10(forward.sum())
        forward /= forward.sum()
    assert MODEL.log10_probabilities(symbols).sum() == pytest.approx(
        expected, rel=1e-10
    )


def test_each_em_iteration_increases_likelihood():
    symbols = np.concatenate(SEQUENCES * 20_000)
    model, likelihoods = MODEL, []
    for _ in range(4):
        likelihoods.append(model.log10_probabilities(symbols).sum())
        model = HiddenMarkov.from_counts(model.expected_counts(symbols), FREQUENCIES)
    assert likelihoods == sorted(set(likelihoods))


def test_scores_are_independent_of_partitioning_and_broadcast_limit(spark, rng):
    training = make_df(
        spark, make_documents(random_sentence(rng, 100) for _ in range(40))
    )
    docs = training.union(training).union(
        make_df(
            spark,
            [make_document(None, random_sentence(rng, 50)), make_document(99, None)],
        )
    )
    expected, actual = (
        LanguageModel.fit(
            df, states=2, iterations=2, max_symbols=8, max_broadcast_tokens=limit
        )
        .score(docs)
        .collect()
        for df, limit in ((training, 10**6), (training.repartition(3), 30))
    )
    assert len(expected) == 82
    assert_same_rows(actual, expected)


def test_likelihood_scores_match_reference_sql_and_beat_baseline_on_held_out_docs(
    spark, sample_dir
):
    rows = likelihood_scores(spark, sample_dir).collect()
    assert all(row.held_out == (fold_of(row.doc_id) == 1) for row in rows)
    training = pa.table({"doc_id": [row.doc_id for row in rows if not row.held_out]})
    expected = query(
        sample_dir, sql_definition("token_count_scores"), training=training
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in rows], expected)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
