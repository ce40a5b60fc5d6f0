"""Test benchmark decontamination on synthetic items and against its SQL definition."""

import re

import pytest

from quotemill.definitions import sql_definition
from quotemill.llm import decontamination
from quotemill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from quotemill.llm.documents import BENCHMARK
from quotemill.llm.queries import benchmark_overlap
from tests.llm.support import make_df, make_documents, query
from tests.support import assert_rows

BENCHMARK_ITEMS = [
    (9, "One two three four"),
    (10, "two, three: FOUR!"),
    (10, "two three four"),
    (2, "Été"),
]
BENCHMARK_ITEMS += [(None, "x y"), (3, "?"), (4, None)]
# Input text -> (word count, matched spans, matched item IDs, text with those spans removed).
CASES = {
    "So: ONE two-three_four, said he.": (7, [(1, 4)], [9, 10], "So: , said he."),
    "one two three and Été Été": (6, [(0, 2), (4, 5)], [2, 9], " and "),
    "one two four été": (4, [], [], "one two four été"),
    "(x y)": (2, [(0, 1)], [], "()"),
    "one two": (2, [], [], "one two"),
    "": (0, [], [], ""),
    None: (0, [], [], None),
}


def inputs(spark):
    return make_df(spark, make_documents(CASES)), make_df(
        spark, [{"item_id": i, "text": text} for i, text in BENCHMARK_ITEMS], BENCHMARK
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_contamination_matches_hand_computed_results(request, session):
    docs_df, benchmark_df = inputs(request.getfixturevalue(session))
    rows = (
        find_contamination(docs_df.union(docs_df), benchmark_df, width=3)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[::2] == rows[1::2]
    assert [(row.n_words, row.spans, row.item_ids) for row in rows[::2]] == [
        case[:3] for case in CASES.values()
    ]
    assert [row.n_hit for row in rows[::2]] == [4, 5, 0, 2, 0, 0, 0]


def test_removes_contaminated_spans_or_documents(spark):
    cleaned_rows = (
        remove_contaminated_spans(*inputs(spark), width=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned_rows] == [case[3] for case in CASES.values()]
    assert_rows(
        drop_contaminated(*inputs(spark), width=3).select("doc_id"),
        [(2,), (4,), (5,), (6,)],
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_job_matches_sql_definition_even_with_saturated_hash_set(
    spark, sample_dir, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(decontamination, "_SET_SLOTS", 1)
    assert_rows(
        benchmark_overlap(spark, sample_dir),
        query(sample_dir, sql_definition("benchmark_overlap")),
    )


def test_plan_uses_broadcast_hash_joins_and_no_python_udfs(spark):
    plan = (
        decontamination._find_ngram_matches(*inputs(spark), width=3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("BroadcastHashJoin") == 3
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_tokenizer_splits_on_all_delimiters_without_regex_extraction(spark):
    texts = [
        f"{char}Ab{char}{char}9é{char}"
        for char in [*map(chr, range(256)), "\u212a", "\u2028", "字", "😀"]
    ]
    tokens_df = (
        make_df(spark, make_documents(texts))
        .repartition(1)
        .select("doc_id", decontamination._tokenize())
    )
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [re.findall(pattern, text.encode().lower().decode()) for text in texts]
    assert [tokens for _, tokens in sorted(tokens_df.collect())] == expected
    assert (
        "regexp_extract_all"
        not in tokens_df._jdf.queryExecution().executedPlan().toString()
    )
