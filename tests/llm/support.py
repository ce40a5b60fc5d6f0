"""Builders for small synthetic corpora and pure-Python reference implementations of the operators."""

import re
import string
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.documents import BENCHMARK, DOCUMENTS, LABELS, PAGES

TABLES = (DOCUMENTS, LABELS, PAGES, BENCHMARK)
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def random_sentence(rng, num_words):
    """Generate a sentence of ``num_words`` random pseudo-words."""
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
            for _ in range(num_words)
        )
        + "."
    )


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = "".join(rng.choices(SYLLABLES, k=3))
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="src0"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def make_df(spark, rows, table=DOCUMENTS):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_corpus(folder, **rows_by_table):
    """Write all corpus tables to ``folder``. Omitted tables are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            table.path(str(folder)),
        )
    return str(folder)


def query(data_dir, sql, **views):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'")
    for name, rows in views.items():
        connection.register(name, rows)
    return connection.execute(sql).fetchall()


def fold_of(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
