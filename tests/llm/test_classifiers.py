"""Tests for the toxicity classifier and quality ranker: numerical correctness, sampling and held-out accuracy."""

import dataclasses

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.llm import convnet
from quotemill.llm.convnet import ConvNetConfig, ConvNet
from quotemill.llm.documents import DOCUMENTS, LABELS, row_key
from quotemill.llm.labelled import stratified_sample
from quotemill.llm.logistic import sigmoid
from quotemill.llm.quality_ranking import fit_bradley_terry, rank_quality
from quotemill.llm.queries import quality_scores, toxicity_scores
from quotemill.llm.toxicity import ToxicityModel, find_best_threshold
from tests.costs import measured
from tests.llm.support import (
    make_document,
    fold_of,
    make_df,
    make_documents,
    random_sentence,
    write_corpus,
)

SMALL = ConvNetConfig(buckets=64)


def random_texts(count, length):
    return list(np.random.default_rng(1).integers(3, SMALL.buckets, (count, length, 1)))


def test_gradients_match_finite_differences():
    texts = random_texts(6, 9)
    labels = np.array([0, 1] * 3)
    net = ConvNet.fit(texts, labels, dataclasses.replace(SMALL, min_steps=3), seed=0)
    net = ConvNet(*(param.astype(np.float64) for param in dataclasses.astuple(net)))
    dense_grads, embedding_ids, sparse_grads = net.gradients(texts, labels)
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, embedding_ids, sparse_grads)

    def compute_loss():
        return np.mean(np.logaddexp(0, net.logits(texts)) - labels * net.logits(texts))

    parameters = [
        net.filters,
        net.filter_biases,
        net.output,
        net.output_bias,
        net.embeddings,
    ]
    for param, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        step = (
            1e-8
            * np.random.default_rng(2).normal(size=param.shape)
            * (net.reach if param is net.filters else 1)
        )
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    texts = random_texts(600, 12)
    labels = np.arange(600) % 2
    for i, (text, label) in enumerate(zip(texts, labels)):
        text[i % 11 : i % 11 + 2, 0] = (1, 2) if label else (2, 1)
    net = ConvNet.fit(
        texts[:500], labels[:500], dataclasses.replace(SMALL, min_steps=400), seed=0
    )
    assert np.mean((net.logits(texts[500:]) > 0) == labels[500:]) > 0.95


def test_logits_are_independent_of_block_size(monkeypatch):
    texts = [random_texts(1, length)[0] for length in range(40)]
    net = ConvNet.fit(
        texts, np.arange(40) % 2, dataclasses.replace(SMALL, min_steps=5), seed=0
    )
    expected = net.logits(texts)
    monkeypatch.setattr(convnet, "_BLOCK_TOKENS", 7)
    assert net.logits(texts) == pytest.approx(expected, abs=1e-5)


def test_best_threshold_is_midpoint_between_classes():
    scores = np.array([0.1, 0.2, 0.2, 0.4, 0.9])
    labels = np.array([0, 0, 0, 1, 1])
    assert find_best_threshold(scores, labels, np.ones(5)) == pytest.approx(0.3)


def test_thresholds_are_tuned_per_language(spark, rng):
    # Synthetic insults: "grok" is toxic in both languages, "meh" only in "touchy".
    cases = [
        (lang, word) for lang in ("touchy", "tough") for word in ("grok", "meh", "fine")
    ] * 200
    rows = [
        make_document(i, f"{random_sentence(rng, 1)} {word} {word} {word}", lang)
        for i, (lang, word) in enumerate(cases)
    ]
    labels = [
        int(word == "grok" or (lang, word) == ("touchy", "meh")) for lang, word in cases
    ]
    model = ToxicityModel.fit(
        make_df(spark, rows),
        spark.createDataFrame(enumerate(labels), "doc_id long, label int"),
    )
    toxic_suffix_text = "fine " * 100_000 + "grok grok grok"
    test_docs = [
        make_document(0, "meh meh meh", "touchy"),
        make_document(1, "meh meh meh", "tough"),
        make_document(2, toxic_suffix_text, None),
    ]
    touchy, tough, unknown = (
        model.score(make_df(spark, test_docs)).orderBy("doc_id").collect()
    )
    assert touchy.score == tough.score
    assert (touchy.flagged, tough.flagged, unknown.flagged, unknown.threshold) == (
        True,
        False,
        True,
        0.5,
    )


def test_threshold_is_tuned_for_language_rare_in_sample(spark, rng):
    # "grok" is a synthetic insult.
    sizes = {"common": 1000, "rare": 25, "scarce": 5}
    cases = [
        (lang, word) for lang, size in sizes.items() for word in ("grok", "fine") * size
    ]
    rows = [
        make_document(i, f"{random_sentence(rng, 1)} {word} {word} {word}", lang)
        for i, (lang, word) in enumerate(cases)
    ]
    labels_df = spark.createDataFrame(
        enumerate(int(word == "grok") for _, word in cases), "doc_id long, label int"
    )
    model = ToxicityModel.fit(make_df(spark, rows * 3), labels_df, max_rows=300)
    assert set(model.thresholds) == {"common", "rare"}
    test_docs = [
        make_document(0, "ba grok grok grok", "rare"),
        make_document(1, "ba fine fine fine", "rare"),
    ]
    assert [
        row.flagged
        for row in model.score(make_df(spark, test_docs)).orderBy("doc_id").collect()
    ] == [True, False]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(3)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.random(len(left)) < sigmoid((left - right) @ true_weights))[
        :, None
    ]
    assert fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    ) == pytest.approx(true_weights, abs=0.1)


def test_quality_cutoff_matches_requested_quantile(spark, sample_dir):
    labels_df = LABELS.read(spark, sample_dir).withColumnRenamed("quality", "label")
    rows = (
        rank_quality(DOCUMENTS.read(spark, sample_dir), labels_df, quantile=0.4)
        .orderBy("strength")
        .collect()
    )
    assert [row.kept for row in rows] == sorted(row.kept for row in rows)
    assert np.mean([row.kept for row in rows]) == pytest.approx(0.6, abs=0.01)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = make_df(spark, make_documents(f"{i:04}" for i in range(3000)) * 2).select(
        "doc_id", row_key(), "text"
    )
    labels_df = spark.range(3000).selectExpr("id AS doc_id", "int(id < 30) AS label")
    sample, repartitioned_sample = (
        stratified_sample(df, labels_df, 200, 10_000, 0, "text")
        for df in (docs_df, docs_df.repartition(3))
    )
    assert np.bincount(sample.labels).tolist() == [100, 30]
    assert sample.weights.sum() == pytest.approx(3000)
    assert sample.rows == repartitioned_sample.rows
    assert len(stratified_sample(docs_df, labels_df, 200, 80, 0, "text").rows) == 20


@pytest.mark.parametrize(
    ("job", "label", "cut"),
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy_without_label_or_metadata_leakage(
    spark, sample_dir, tmp_path, job, label, cut
):
    docs, labels = (
        pq.read_table(table.path(sample_dir)).to_pylist()
        for table in (DOCUMENTS, LABELS)
    )
    predictions = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert all(
        row.predicted == (row.score >= cut) and row.held_out == (fold_of(i) == 0)
        for i, row in predictions.items()
    )
    held_out = [row for row in labels if fold_of(row["doc_id"]) == 0]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row[label] for row in held_out]
        )
        > 0.95
    )

    flipped_labels = [
        row | {label: 1 - row[label]} if fold_of(row["doc_id"]) == 0 else row
        for row in labels
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[doc | {"lang": None, "source": "x"} for doc in docs],
        labels=flipped_labels,
    )
    scores = {row.doc_id: row.score for row in job(spark, data_dir).collect()}
    assert scores == pytest.approx(
        {doc_id: row.score for doc_id, row in predictions.items()}
    )


def test_threshold_tuning_does_not_shuffle_texts(spark_without_broadcasts, rng):
    spark = spark_without_broadcasts
    texts = [random_sentence(rng, 500) for _ in range(600)]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id % 2) AS label"
    )
    with measured(spark) as metrics:
        model = ToxicityModel.fit(
            make_df(spark, make_documents(texts)), labels_df, max_rows=20, shape=SMALL
        )
    assert list(model.thresholds) == ["en"]
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 4
