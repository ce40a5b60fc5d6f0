"""Test language identification against a reference implementation and on held-out documents."""

import re
from collections import Counter

import pytest

from quotemill.llm.language_id import LanguageProfiles
from quotemill.llm.queries import language_id
from tests.llm.support import make_document, fold_of, make_df, make_documents, query

TRAINING_TEXTS = {
    "en": "The quick brown fox jumps over the lazy dog, and then the other foxes think that this is the way.",
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und die anderen Füchse schauen sich das an.",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку, а другие лисы смотрят на это.",
}


def build_ngram_profile(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def profile_similarity(text, language):
    doc_profile = build_ngram_profile(text, 40)
    lang_profile = build_ngram_profile(TRAINING_TEXTS[language], 100)
    distance = sum(
        abs(rank - lang_profile.index(ngram)) if ngram in lang_profile else 100
        for rank, ngram in enumerate(doc_profile)
    )
    return 1 - distance / (100 * len(doc_profile))


@pytest.fixture(scope="module")
def identify(spark):
    rows = [make_document(0, text, lang) for lang, text in TRAINING_TEXTS.items()] + [
        make_document(1, "zzz " * 99, None)
    ]
    profiles = LanguageProfiles.fit(make_df(spark, rows), size=100)
    return (
        lambda texts: profiles.identify(make_df(spark, make_documents(texts)), size=40)
        .orderBy("doc_id")
        .collect()
    )


def test_scores_match_out_of_place_reference(identify):
    texts = [
        "THE OTHER WAY",
        "Die Hunde schauen 2024",
        "Другие собаки",
        "Ein Hund. " + "the other fox " * 200_000,
    ]
    rows = identify(texts)
    assert [row.lang_pred for row in rows] == ["en", "de", "ru", "en"]
    expected = [
        profile_similarity(text, row.lang_pred) for text, row in zip(texts, rows)
    ]
    assert [row.score for row in rows] == pytest.approx(expected)


def test_only_texts_without_letters_are_undetermined(identify):
    rows = identify([None, "", "12 -- ½ 😀", "𠀀", "字"])
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 3 + [
        ("de", 0)
    ] * 2


def test_held_out_accuracy(spark, sample_dir):
    expected_langs = dict(query(sample_dir, "SELECT doc_id, lang FROM documents"))
    held_out = language_id(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in expected_langs if fold_of(doc_id) == 0
    }
    assert sum(
        row.lang_pred == expected_langs[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
