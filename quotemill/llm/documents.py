"""Corpus table definitions and helpers for document schemas, keys and deduplication."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.operators.joins import Lookup
from quotemill.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")

NUM_FOLDS = 5


def to_document_schema(df: DataFrame) -> DataFrame:
    """Cast ``df`` to the documents schema, filling missing columns with null and dropping extra ones."""
    fields = StructType.fromDDL(DOCUMENTS.schema)
    columns = (
        F.col(field.name) if field.name in df.columns else F.lit(None)
        for field in fields
    )
    return df.select(
        *(
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, fields)
        )
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars``."""
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def row_key() -> Column:
    """Return a hash key that identifies a document even when ``doc_id`` is null or shared by different texts."""
    return F.xxhash64("doc_id", "text", F.isnull("text")).alias("row_key")


def in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``, one of five deterministic folds. A null ``doc_id`` is in none."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def map_column_values(
    column: str, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up each value of ``column`` in ``mapping``, using ``default`` for nulls and unmapped values."""
    if not mapping:
        return F.lit(default)
    map_column = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(map_column, F.col(column)), F.lit(default))


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``, keeping the row whose remaining columns sort first.

    Text is shuffled only for rows with a duplicate id.
    """
    docs = to_document_schema(df)
    keyed = docs.withColumn("id_key", F.xxhash64("doc_id"))
    duplicates = Lookup.of(
        keyed.groupBy("id_key").count().filter(F.col("count") > 1).select("id_key"),
        ["id_key"],
    )
    if duplicates.is_empty():
        return docs
    details = F.min(F.struct("lang", "source", "n_chars")).alias("details")
    deduped = duplicates.join(keyed, "left_semi").groupBy("doc_id", "text").agg(details)
    return (
        duplicates.join(keyed, "left_anti")
        .select(docs.columns)
        .union(deduped.select("doc_id", "text", "details.*"))
    )
