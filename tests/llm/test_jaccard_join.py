"""Test the n-gram Jaccard similarity join against a brute-force comparison of all document pairs."""

import itertools
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.definitions import sql_definition
from quotemill.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_edges,
)
from quotemill.llm.linking import UnionFind, find_connected_components
from quotemill.llm.queries import jaccard_groups
from quotemill.llm.set_trie import SetTrie
from tests.llm.support import (
    ascii_lower,
    make_document,
    replace_random_words,
    make_df,
    make_documents,
    random_sentence,
    query,
    reference_components,
    split_words,
)
from tests.support import assert_rows


def expected_similar_pairs(sets, threshold):
    pairs = itertools.combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def expected_groups(sets, threshold):
    return reference_components(
        range(len(sets)), expected_similar_pairs(sets, threshold)
    )


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.sampled_from(["1/2", "4/5", "1"]),
)
def test_trie_components_match_brute_force(sets, threshold):
    members = list(range(len(sets)))
    trie = SetTrie(
        [sum(1 << bit for bit in bits) for bits in sets],
        list(map(len, sets)),
        members,
        Fraction(threshold),
    )
    union_find = UnionFind(members)
    for member in members:
        trie.link(member, union_find)
    assert dict(enumerate(members)) | dict(union_find.edges()) == expected_groups(
        sets, Fraction(threshold)
    )


@pytest.mark.parametrize(
    ("session", "width", "threshold", "tile_items"),
    [("spark", 4, "0.85", 4), ("spark_without_broadcasts", 1, "0.5", 8)],
)
def test_groups_match_brute_force_with_chains_clusters_and_boilerplate(
    request, rng, session, width, threshold, tile_items
):
    boilerplate = random_sentence(rng, 120)
    texts = [random_sentence(rng, length) for length in (3, 8, 30, 100, 200)] + [
        f"{boilerplate} {random_sentence(rng, n)}" for n in range(30)
    ]
    for _ in range(160):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(3)))
    # This text and its truncated copy share 17 of 20 4-word shingles, a Jaccard similarity of exactly 0.85.
    boundary_text = random_sentence(rng, 23)
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 3)[0],
        "One two",
        "one\tTWO",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    shingle_sets = [get_shingles(text, width) for text in texts]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), group_id)
        for doc_id, group_id in expected_groups(
            shingle_sets, Fraction(threshold)
        ).items()
    ]
    docs_df = make_df(request.getfixturevalue(session), make_documents(texts))
    assert_rows(
        near_duplicate_groups(docs_df, width, float(threshold), tile_items), expected
    )


def test_finds_all_edges_between_distinct_texts(spark, rng):
    texts = [random_sentence(rng, length) for length in (20, 60, 150)]
    for _ in range(60):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(3)))
    shingle_sets = [get_shingles(text, 5) for text in texts]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected = [
        (b, a, False)
        for a, b in expected_similar_pairs(shingle_sets, Fraction(4, 5))
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    expected += [
        (doc_id, canonical_id, True)
        for doc_id, canonical_id in enumerate(canonical_ids)
        if canonical_id != doc_id
    ]
    assert_rows(
        near_duplicate_edges(make_df(spark, make_documents(texts)), tile_items=4),
        expected,
    )


def test_large_near_duplicate_cluster_scales_linearly(spark):
    processed_count = spark.sparkContext.accumulator(0)

    def link_all(tile, union_find):
        processed_count.add(len(tile))
        assert len(tile) < 200
        for member in range(len(tile)):
            union_find.link(0, member)

    cluster_df = spark.range(20_000).selectExpr(
        "id AS node", "1L AS size", "array(0L) AS cells", "1 AS stored_in"
    )
    assert_rows(
        find_connected_components(cluster_df, link_all, tile_items=100)
        .groupBy("component")
        .count(),
        [(0, 20_000)],
    )
    assert processed_count.value < 1.3 * 20_000


def test_deduplication_keeps_one_document_per_group(spark, rng):
    text = random_sentence(rng, 200)
    rows = [
        make_document(5, text),
        *[make_document(2, replace_random_words(rng, text, 1))] * 2,
        make_document(None, text),
    ]
    rows += [make_document(8, ""), make_document(9, "")]
    assert_rows(
        drop_near_duplicates(make_df(spark, rows)).select("doc_id"),
        [(2,), (None,), (8,), (9,)],
    )


def test_job_matches_sql_definition(spark, sample_dir):
    assert_rows(
        jaccard_groups(spark, sample_dir),
        query(sample_dir, sql_definition("jaccard_groups")),
    )
