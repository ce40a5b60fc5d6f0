"""Test the pipeline on a corpus with injected defects, and every job and stage on edge-case and empty tables."""

import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm import queries
from quotemill.llm.documents import DOCUMENTS
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.language_id import LanguageProfiles
from quotemill.llm.language_model import LanguageModel
from quotemill.llm.quality_ranking import rank_quality
from quotemill.llm.toxicity import ToxicityModel
from quotemill.workspace import materialize
from tests.llm.support import (
    make_document,
    replace_random_words,
    make_df,
    make_documents,
    random_sentence,
    write_corpus,
)
from tests.support import assert_rows

ROW_LEVEL_QUERIES = [
    queries.language_id,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.jaccard_groups,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.likelihood_scores,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CLASHING_COLUMNS = "row_key id_key _key n_words kept words node size count domain epoch n_tokens component_id score".split()


def test_each_stage_removes_its_injected_defects(spark, rng, tmp_path):
    clean_texts = [
        f"{random_sentence(rng, 100)}\n{random_sentence(rng, 100)}" for _ in range(30)
    ]
    boilerplate = random_sentence(rng, 30)
    question = random_sentence(rng, 15)
    injected_texts = {
        100: random_sentence(rng, 80).replace(" ", "### ") + "###",
        101: clean_texts[0],
        102: f"{random_sentence(rng, 80)}\n{boilerplate}",
        103: f"{replace_random_words(rng, boilerplate, 1)}\n{random_sentence(rng, 80)}",
        104: replace_random_words(rng, clean_texts[1].replace("\n", " "), 2),
        105: f"{random_sentence(rng, 50)} {question.upper()} {random_sentence(rng, 50)}",
    }
    rows = make_documents(clean_texts) + [
        make_document(*entry) for entry in injected_texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": question}]
    )

    docs, removed_ids = DOCUMENTS.read(spark, data_dir), []
    for stage in STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            [
                row.doc_id
                for row in docs.join(output_df, "doc_id", "left_anti").collect()
            ]
        )
        docs = output_df
    assert removed_ids == [[100], [101], [104], [105]]
    expected = dict(enumerate(clean_texts)) | {
        102: injected_texts[102],
        103: injected_texts[103].split("\n")[1],
    }
    assert {
        row.doc_id: row.text for row in corpus_pipeline.run(spark, data_dir).collect()
    } == expected


def with_clashing_columns(df):
    """Add non-comparable map columns whose names collide with columns the operators use."""
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(2)) for name in CLASHING_COLUMNS}
    )


@pytest.mark.parametrize(
    "operator",
    [
        extract_main_text,
        lambda df: LanguageProfiles.fit(df).identify(df),
        lambda df: rank_quality(df, df),
        lambda df: ToxicityModel.fit(df, df).score(df),
        lambda df: LanguageModel.fit(df, iterations=1).score(df),
    ],
    ids=["extraction", "language", "quality", "toxicity", "likelihood"],
)
def test_extra_columns_do_not_affect_results(spark, rng, operator):
    docs = make_df(spark, make_documents(random_sentence(rng, 20) for _ in range(6)))
    input_df = docs.selectExpr(
        "*", "doc_id % 2 AS label", "doc_id AS page_id", "source AS url", "text AS html"
    )
    assert_rows(operator(with_clashing_columns(input_df)), operator(input_df).collect())


def odd_tables():
    rng = random.Random(8)
    text = random_sentence(rng, 60)
    texts = [
        None,
        "",
        " \n\t",
        "\x00",
        "😀",
        "x" * 1_200_000,
        random_sentence(rng, 120_000),
        "same line\n" * 30_000,
        text,
        text,
    ]
    null_id_docs = [
        make_document(None, doc_text, None, None)
        for doc_text in (None, text, text, random_sentence(rng, 60))
    ]
    edge_case_id_docs = [
        make_document(8, text),
        make_document(8, random_sentence(rng, 60)),
        make_document(-(2**63), "a"),
    ]
    labels = [
        (8, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (6, 0),
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 1),
    ]
    return {
        "documents": [*make_documents(texts), *null_id_docs, *edge_case_id_docs],
        "labels": [
            {"doc_id": doc_id, "quality": label, "toxic": label}
            for doc_id, label in labels
        ],
        "pages": [
            {"page_id": None, "url": None, "html": None},
            *[{"page_id": 1, "url": "u", "html": "<p>é"}] * 2,
        ],
        "benchmark": [
            {"item_id": None, "text": None},
            {"item_id": 1, "text": "same line"},
        ],
    }


@pytest.fixture(scope="module", params=[odd_tables, dict], ids=["odd", "empty"])
def tables(request):
    return request.param()


@pytest.fixture(scope="module")
def results(spark, tables, tmp_path_factory):
    """Run every job and stage concurrently, and map each to a future holding its collected rows."""
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
    docs = with_clashing_columns(DOCUMENTS.read(spark, data_dir))

    def collect_rows(job):
        return (
            job(spark, docs, data_dir) if job in STAGES else job(spark, data_dir)
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(collect_rows, job)
            for job in [*STAGES, *ROW_LEVEL_QUERIES, queries.page_texts]
        }


@pytest.mark.parametrize("job", ROW_LEVEL_QUERIES)
def test_returns_one_complete_result_per_input_row(results, tables, job):
    rows = results[job].result()
    assert Counter(row.doc_id for row in rows) == Counter(
        row["doc_id"] for row in tables.get("documents", [])
    )
    assert all(None not in row for row in rows if row.doc_id is not None)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize(("stage", "kept"), list(zip(STAGES, [8, 13, 14, 16, None])))
def test_stages_preserve_document_columns(results, tables, stage, kept):
    rows = results[stage].result()
    assert bool(rows) == bool(tables)
    assert not rows or kept in (None, len(rows))
    assert all(
        list(row.asDict())[: None if kept else len(COLUMNS)] == COLUMNS for row in rows
    )


def test_page_texts_handles_nulls_and_duplicates(results, tables):
    expected = {(None, None, "", 0): 1, (1, "u", "é", 1): 2} if tables else {}
    assert Counter(results[queries.page_texts].result()) == expected
