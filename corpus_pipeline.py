"""Build a training data mixture from raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All but the last return the schema of the documents table; extra input columns are ignored.
Texts are never truncated, a null language or source is treated as a regular value, and empty input gives empty output.

Run the full pipeline with ``spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.documents import BENCHMARK, DOCUMENTS
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.line_dedup import deduplicate_lines
from quotemill.llm.mixing import mix_sources
from quotemill.llm.quality_rules import drop_low_quality
from quotemill.llm.queries import MIX_CONFIG
from quotemill.session import get_cli_session
from quotemill.workspace import materialize, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones. Only the text is checked."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents left blank as a result. Duplicate rows are collapsed into one."""
    deduped_df = deduplicate_lines(docs)
    return deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    ).drop("n_removed_lines")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mixture, returning one row per use of a document with its epoch. Texts with no words are excluded."""
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_df = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_df)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the mixture as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    args = parser.parse_args()
    with get_cli_session() as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
