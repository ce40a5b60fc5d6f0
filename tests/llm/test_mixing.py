"""Test token budgets against hand-computed values, and source mixing against each source's ordered sample stream."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotemill.llm.mixing import MixConfig, allocate_leaf_budgets, mix_sources
from tests.llm.support import make_document, make_df, random_sentence

RECIPE = MixConfig(
    sources_by_domain={"books": ["novels", "plays"]},
    domain_weights={"books": 1, "web": 1},
    language_weights={"en": 3, "de": 1},
    source_weights={"spam": 0},
    max_epochs=2,
)
LEAVES = [
    ("books", "en", "novels", 500),
    ("books", "en", "plays", 25),
    ("books", "de", "novels", 250),
    ("web", None, None, 5000),
    ("web", "en", "spam", 225),
]


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (160, [30, 30, 20, 80]),
        # Plays are exhausted, so the shortfall is reallocated to novels in the same language.
        (1600, [550, 50, 200, 800]),
        # English books are exhausted, so the shortfall is reallocated to German books.
        (3000, [1000, 50, 450, 1500]),
        # The web domain gets extra budget only after all books are exhausted.
        (None, [1000, 50, 500, 4450]),
        (99_999, [1000, 50, 500, 10_000]),
    ],
)
def test_budget_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, total, budgets
):
    leaves_df = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, tokens long"
    )
    allocations = allocate_leaf_budgets(
        leaves_df, replace(RECIPE, total_tokens=total)
    ).collect()
    assert {row[:4]: row.budget for row in allocations} == dict(zip(LEAVES, budgets))


def streams(mixture_df):
    by_source = defaultdict(list)
    for row in mixture_df.orderBy("epoch", "draw").collect():
        by_source[row.source].append(row)
    return by_source


def test_each_leaf_samples_prefix_of_its_seeded_stream(
    spark, spark_without_broadcasts, rng
):
    sources = ["big"] * 400 + ["small"] * 20 + [None] * 100 + ["spam"] * 10
    rows = [
        make_document(i, random_sentence(rng, rng.randrange(1, 20)), source=source)
        for i, source in enumerate(sources)
    ]
    config = replace(RECIPE, total_tokens=4001, max_epochs=3)
    full_streams = streams(
        mix_sources(make_df(spark, rows), replace(config, total_tokens=10**9))
    )
    reordered_df = make_df(
        spark_without_broadcasts,
        [*rows[::-1], *rows[:50], make_document(-1, None, source="big")],
    )
    sampled = streams(mix_sources(reordered_df.repartition(3), config))

    budgets = {
        source: sum(row.budgeted_tokens for row in stream)
        for source, stream in sampled.items()
    }
    assert sum(budgets.values()) == 4001 and abs(budgets["big"] - budgets[None]) <= 1
    assert (
        sampled["small"] == full_streams["small"]
        and len(sampled["small"]) == 60
        and "spam" not in sampled
    )
    for source, stream in sampled.items():
        assert stream[:-1] == full_streams[source][: len(stream) - 1]
        assert stream[-1].doc_id == full_streams[source][len(stream) - 1].doc_id
        assert 0 < stream[-1].budgeted_tokens <= stream[-1].n_tokens
    first_epoch, second_epoch = (
        [row.doc_id for row in full_streams["big"] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(400))


def test_supports_custom_seed_and_token_count_expression(spark):
    docs = make_df(spark, [make_document(i, "0123456789") for i in range(100)])
    sample_a, sample_b = (
        mix_sources(
            docs, MixConfig(total_tokens=200, seed=seed), F.length("text")
        ).collect()
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 20
    assert {row.doc_id for row in sample_a} != {row.doc_id for row in sample_b}


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(source_weights={"spam": -1})
