"""Test text signals against the reference SQL, and the label model against known accuracies."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.definitions import sql_definition
from quotemill.llm.quality_rules import ABSTAIN, BAD, GOOD, LabelModel, assess_quality
from quotemill.llm.queries import quality_verdicts
from quotemill.llm.signals import text_signals
from tests.llm.support import make_df, make_documents, random_sentence, query
from tests.support import assert_same_rows

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_signals_match_hand_computed_counts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é😀\xa0<b>\x0b#": (2, 7, 3, 0, 0),
        "a b\na b \na b\n\n\nA b": (8, 8, 0, 1, 6),
        "a b c": (3, 3, 0, 0, 0),
        "a b c x a b c y": (8, 8, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
    }
    assert text_signals(make_df(spark, make_documents(cases))).orderBy("doc_id").select(
        BASE_METRICS
    ).collect() == list(cases.values())


def test_label_model_recovers_accuracies_without_labels(spark):
    np_rng = np.random.default_rng(4)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.7, "coin": 0.5}
    is_good = np_rng.random(30_000) < 0.7
    votes = {}
    for name, accuracy in accuracies.items():
        predicted_good = is_good == (np_rng.random(30_000) < accuracy)
        votes[name] = np.where(
            np_rng.random(30_000) < 0.3, ABSTAIN, np.where(predicted_good, GOOD, BAD)
        )
    model = LabelModel.fit(
        spark.createDataFrame(pd.DataFrame(votes)),
        {name: F.col(name) for name in votes},
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.classes[1] == pytest.approx(0.7, abs=0.02)


def test_tolerates_one_failed_rule_but_rejects_low_quality_docs_and_base_check_failures(
    spark, rng
):
    expected_kept = {random_sentence(rng, 80): True for _ in range(200)}
    expected_kept |= {
        random_sentence(rng, 80).replace(" ", sep)[:-1]: False
        for sep in (" | ", "### ")
        for _ in range(10)
    }
    expected_kept |= {
        random_sentence(rng, 80)[:-1]: True,
        random_sentence(rng, 50): True,
        random_sentence(rng, 49): False,
    }
    without_short_words = random_sentence(rng, 80).replace(" ", "en ")
    expected_kept |= {
        without_short_words: True,
        f"{random_sentence(rng, 30)} " * 2: False,
    }
    rows = (
        assess_quality(make_df(spark, make_documents(expected_kept)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == list(expected_kept.values())


def test_keeps_all_documents_in_clean_corpus(spark, rng):
    texts = [random_sentence(rng, 60)[: rng.choice([-1, None])] for _ in range(400)]
    assert (
        assess_quality(make_df(spark, make_documents(texts))).where("NOT kept").count()
        == 0
    )


def test_quality_verdicts_match_reference_sql_and_labels(spark, sample_dir):
    rows = quality_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        query(sample_dir, sql_definition("base_quality_counts")),
    )
    labels = dict(query(sample_dir, "SELECT doc_id, quality FROM labels"))
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98
